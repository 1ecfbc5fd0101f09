"""Chances to exceed the surety ceiling, against enumeration and simulation."""

from __future__ import annotations

from itertools import product

import numpy as np

from ledgercast.plans.revenue import bonding_capacity_job
from ledgercast.plans.surety import surety_breach_risk, surety_breach_risk_job

MONTHS = [f"2025-0{k}-01" for k in range(1, 7)]


def true_chance(sizes, chances, limit):
    return sum(
        np.prod([p if won else 1 - p for p, won in zip(chances, outcome)])
        for outcome in product([0, 1], repeat=len(sizes)) if np.dot(outcome, sizes) > limit
    )


def test_equals_enumeration_within_the_allowed_error(spark):
    draw = np.random.default_rng(4)
    # made-up pursuits: large ones, small ones, free ones, and one that takes value away
    wins = [
        (firm, MONTHS[draw.integers(6)], float(size), float(draw.choice([0, 0.1, 0.5, 0.9, 1])), k % 7 > 0)
        for firm in range(6) for k, size in enumerate([*draw.integers(1, 60, 10) * 1e6, 0, -2e7])
    ]
    limits = [(firm, month, 1e8, None if firm == 5 else float(draw.integers(-2, 15)) * 1e7) for firm in range(7) for month in MONTHS]
    pursuits = spark.createDataFrame(wins, "firm_id long, month string, amount double, chance double, bonded boolean")
    capacity = spark.createDataFrame(limits, "firm_id long, month string, ceiling double, capacity double")
    got = surety_breach_risk(*(x.withColumn("month", x["month"].cast("date")) for x in (capacity, pursuits))).collect()
    assert len(got) == len(limits)
    for row in got:
        so_far = [(w[2], w[3]) for w in wins if w[0] == row["firm_id"] and w[1] <= str(row["month"]) and w[4]]
        assert row["pursuits"] == len(so_far) and abs(row["expected"] - sum(a * p for a, p in so_far)) < 1
        if row["capacity"] is None:
            assert row["breach_chance"] is None
            continue
        low, high = (true_chance(*zip(*so_far), row["capacity"] + e) if so_far else row["capacity"] + e < 0 for e in (1e5, -1e5))
        assert low - 0.01 <= row["breach_chance"] <= high + 0.01


def test_very_many_pursuits(spark):
    wins = spark.range(40_000).selectExpr(
        "1L firm_id", "DATE'2025-01-01' month", "1e3 * (1 + id % 50) amount", "0.3 + (id % 5) / 10 chance", "true bonded"
    ).selectExpr("firm_id", "month", "double(amount) amount", "double(chance) chance", "bonded")
    limits = spark.createDataFrame([(1, 1e9, 5.1e8)], "firm_id long, ceiling double, capacity double").selectExpr("*", "DATE'2025-03-01' month")
    row = surety_breach_risk(limits, wins).first()
    k = np.arange(40_000)
    sizes, chances = 1e3 * (1 + k % 50), 0.3 + (k % 5) / 10
    draw = np.random.default_rng(1)
    totals = np.array([sizes[draw.random(len(k)) < chances].sum() for _ in range(3_000)])
    assert row["pursuits"] == 40_000
    assert (totals > 5.11e8).mean() - 0.04 <= row["breach_chance"] <= (totals > 5.09e8).mean() + 0.04


def test_rows_are_those_of_the_bonding_capacity(spark, odd, sf001):
    for root in (odd, sf001):
        got, capacity = surety_breach_risk_job(spark, root).toPandas(), bonding_capacity_job(spark, root).toPandas()
        assert len(got) == len(capacity) and not got.duplicated(["firm_id", "month"]).any()
        known = got.breach_chance.dropna()
        assert len(known) == capacity.capacity.notna().sum() and known.between(0, 1).all()
