"""Indicator parsing and the price-index grid against reference SQL; trend extension by its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgercast.reference_sql import reference_sql
from ledgercast.sources import indicators
from tests.compare import assert_same

CASES = [
    ("monthly_indicators", indicators.monthly_indicators_job, ["indicator", "month"]),
    ("cpi_from_grid", indicators.cpi_from_grid_job, ["month"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), reference_sql(f"sources/{name}.sql"), root, key)


def test_published_text_parsing(spark):
    # Made-up published values and dates covering each accepted format.
    rows = [("X", "2019-03-01", "$21.384 trillion"), ("X", "03/14/2019", "7.25%"),
            ("X", "march 1, 2019", "256.100"), ("X", "MAR 2019", " 1,234.5 "),
            ("X", "2019-02-30", "1"), ("X", "2019-04-01", "n/a"), ("X", "soon", "3")]
    df = spark.createDataFrame(rows, "indicator string, observed string, value string")
    got = sorted((str(r.date), r.value) for r in indicators.parse_observations(df).collect())
    assert got == [("2019-03-01", 21.384), ("2019-03-01", 256.1), ("2019-03-01", 1234.5), ("2019-03-14", 7.25)]


def test_indicators_are_monthly_before_their_trend_is_fitted(spark, sf001):
    series = indicators.observed_series(spark, sf001).toPandas()
    for _, g in series.groupby("indicator"):
        months = sorted(m.year * 12 + m.month for m in g.month)
        assert months == list(range(months[0], months[-1] + 1))
    rows = spark.createDataFrame([("A", "2020-01-01", 1.0), ("A", "2020-04-01", 2.0)], "indicator string, month string, value double")
    got = indicators.every_month(rows.withColumn("month", F.to_date("month"))).orderBy("month").collect()
    assert [r.value for r in got] == [1.0, 1.0, 1.0, 2.0]


def test_trend_extends_to_next_january_on_a_line(spark):
    rows = [("A", f"2020-{m:02d}-01", 10.0 + 2 * m) for m in range(1, 10)]
    df = spark.createDataFrame(rows, "indicator string, month string, value double").withColumn(
        "month", F.to_date("month"))
    out = indicators.extend_trend(df, points=6).filter(F.col("kind") == "extended").orderBy("month").collect()
    assert [str(r.month) for r in out] == ["2020-10-01", "2020-11-01", "2020-12-01", "2021-01-01"]
    assert [round(r.value, 9) for r in out] == [30.0, 32.0, 34.0, 36.0]
