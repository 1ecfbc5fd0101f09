"""Forecast accuracy and ranges, the regional outlook and the nightly checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgercast.plans import preflight, region_outlook, revenue


def test_regions_add_up_to_all(spark, sf001):
    got = region_outlook.region_outlook_job(spark, sf001).toPandas()
    numbers = got.columns[3:]
    total = got[got.level == "all"].set_index("month")[numbers].sort_index().astype(float).fillna(0)
    parts = got[got.level == "region"].groupby("month")[list(numbers)].sum().astype(float)
    assert len(total) == 12 and total.to_numpy() == pytest.approx(parts.to_numpy())


def test_checks_report_and_name_what_fails(spark):
    # made-up outcomes: one check with failures, the others without anything to look at
    things = spark.createDataFrame([(1, "a", 2), (1, "a", 3), (2, None, 1), (3, "b", 4)], "firm_id long, name string, rows long")
    found = preflight.outcomes("plan_labels", things, F.col("firm_id") < 3, "name")
    assert {tuple(r)[1:] for r in found.collect()} == {(1, "a", 5, True), (2, "", 1, True), (None, None, 4, False)}
    report = {r["check"]: tuple(r)[1:] for r in preflight.preflight_report(found).collect()}
    assert report.pop("plan_labels") == (10, 6, False) and set(report.values()) == {(0, 0, True)} and len(report) == 7
