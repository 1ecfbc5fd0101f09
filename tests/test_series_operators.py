"""Small series operators on made-up rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgercast.functions.columns import interactions
from ledgercast.operators.series import impute_mean, keep_changes


def _m(i):
    return dt.date(2024, i, 1)


def test_keep_changes_keeps_first_of_each_run(spark):
    # Made-up series: repeats, a null inside a run, and a second firm.
    df = spark.createDataFrame(
        [(1, _m(1), 5.0), (1, _m(2), 5.0), (1, _m(3), 0.0), (1, _m(4), 0.0), (1, _m(5), None),
         (1, _m(6), None), (1, _m(7), 0.0), (2, _m(1), 0.0), (2, _m(2), 0.0)],
        "firm_id long, month date, revenue double",
    )
    got = sorted((r.firm_id, r.month.month) for r in keep_changes(df, "revenue", ["firm_id"]).collect())
    assert got == [(1, 1), (1, 3), (1, 5), (1, 6), (1, 7), (2, 1)]


def test_impute_mean_uses_training_rows_only(spark):
    df = spark.createDataFrame(
        [(1, _m(1), 2.0, True), (1, _m(2), None, True), (1, _m(3), 4.0, True), (1, _m(4), 100.0, False),
         (1, _m(5), None, False), (2, _m(1), None, True)],
        "firm_id long, month date, x double, is_train boolean",
    )
    got = {(r.firm_id, r.month.month): r.x for r in impute_mean(df, ["x"], ["firm_id"], "is_train").collect()}
    assert got == {(1, 1): 2.0, (1, 2): 3.0, (1, 3): 4.0, (1, 4): 100.0, (1, 5): 3.0, (2, 1): None}


def test_interactions_multiply_pairs(spark):
    df = spark.createDataFrame([(2.0, 3.0, None)], "a double, b double, c double")
    r = df.select(*interactions([("a", "b"), ("a", "c")])).first()
    assert (r.a_x_b, r.a_x_c) == (6.0, None)
    assert df.select(F.lit(1)).count() == 1
