"""Percentiles of totals of wins against enumeration and against a fine convolution."""

from __future__ import annotations

import numpy as np
import pytest

from ledgercast.operators import chances
from ledgercast.plans import awards
from ledgercast.sources.schedule import first_rows, read_schedule

DRAW = np.random.default_rng(2)


def all_totals(sizes, odds):
    totals, weights = np.zeros(1), np.ones(1)
    for size, p in zip(sizes, odds):
        totals, weights = np.concatenate([totals, totals + size]), np.concatenate([weights * (1 - p), weights * p])
    return totals, weights


def is_right(values, totals, weights, slack=0.0):
    assert values == sorted(values)
    for value, (chance, _) in zip(values, chances.PERCENTILES.values()):
        near = 1e-6 + 1e-9 * abs(value)
        assert weights[totals <= value + near].sum() >= chance - chances.ERROR - slack
        assert weights[totals < value - near].sum() <= chance + chances.ERROR + slack


@pytest.mark.parametrize("limit", [1 << 14, 1 << 5])
@pytest.mark.parametrize("case", range(12))
def test_small_pipelines_equal_enumeration(case, limit, monkeypatch):
    monkeypatch.setattr(chances, "_TOTALS", limit)  # a low limit puts most wins on the grid
    n = (1, 2, 5, 9, 14, 18)[case % 6]
    sizes = np.round(DRAW.lognormal(14, 1.5, n), 2)
    odds = DRAW.choice([0, 0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0], n) if case < 9 else np.full(n, 0.03)
    if case in (4, 10):
        sizes[:] = 1_000_000.0
    is_right(chances.win_percentiles(sizes, odds), *all_totals(sizes, odds))


def test_totals_of_equal_and_of_many_wins():
    equal = chances.win_percentiles(np.full(300, 5.0), np.full(300, 0.5))
    assert equal == [5.0 * k for k in (139, 150, 161)]
    sizes, odds = np.round(DRAW.lognormal(3, 1, 700)), DRAW.uniform(0, 1, 700)  # whole sizes: a plain convolution is exact
    weights = np.ones(1)
    for size, p in zip(sizes.astype(int), odds):
        longer = np.zeros(len(weights) + size)
        longer[:len(weights)] += (1 - p) * weights
        longer[size:] += p * weights
        weights = longer
    is_right(chances.win_percentiles(sizes, odds), np.arange(len(weights)), weights)


def test_series_of_any_length(spark):
    few = [(1, 10.0, 0.5), (1, 20.0, 0.5), (2, 7.0, 1.0), (3, 5.0, 0.0)]
    many = [(4, float(s), float(p)) for s, p in zip(DRAW.integers(1, 40, 9_000), DRAW.uniform(0, 1, 9_000))]
    table = spark.createDataFrame(few + many, "firm long, size double, chance double")
    got = {r["firm"]: tuple(r)[1:] for r in chances.total_percentiles(table, ["firm"], "size", "chance").collect()}
    assert got[2] == (1, 7.0, 7.0, 7.0, 7.0) and got[3] == (1, 0.0, 0.0, 0.0, 0.0)
    assert got[1][:2] == (2, 15.0) and got[1][2] == 0.0 and got[1][4] == 30.0
    sizes, odds = np.array(many)[:, 1], np.array(many)[:, 2]
    draws = (DRAW.uniform(size=(4_000, len(sizes))) < odds) @ sizes
    is_right(list(got[4][2:]), draws, np.full(4_000, 1 / 4_000), slack=0.03)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_award_range_of_sample_firms(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = awards.award_range_job(spark, root).toPandas().set_index("firm_id")
    firsts = first_rows(read_schedule(spark, root), ["firm_id", "month", "amount", "probability"]).toPandas()
    anchor = awards.firm_anchors(spark, root).toPandas().set_index("firm_id").anchor
    firsts = firsts[firsts.firm_id.isin(anchor.index) & firsts.amount.notna() & firsts.probability.between(0, 100)]
    ahead = [(m.year - anchor[f].year) * 12 + m.month - anchor[f].month for f, m in zip(firsts.firm_id, firsts.month)]
    firsts = firsts[[1 <= k <= 12 for k in ahead]]
    assert set(firsts.firm_id) == set(got.index) and len(got) > 0
    for firm, g in firsts.groupby("firm_id"):
        row, odds = got.loc[firm], g.probability.to_numpy() / 100
        assert row.pursuits == len(g) and row.expected == pytest.approx((g.amount * odds).sum())
        if len(g) <= 18:
            is_right([row.p10, row.p50, row.p90], *all_totals(g.amount.to_numpy(), odds))
