"""Jobs that add to a table: what a second run does."""

from __future__ import annotations

import datetime as dt
from ledgercast.sources import snapshots
from ledgercast.sources.tables import SCHEMAS, read_table


def test_new_labels_are_appended_once_and_never_changed(spark, scratch_dir):
    def row(firm, month, value, day):
        return firm, "profit", f"{month}, 2024", month, 2024, [value] * 15, dt.datetime(2025, 1, day)

    def table():
        return sorted((r["firm_id"], r["closing_month"].month, r["plan"][0]) for r in spark.read.parquet(folder).collect())

    folder = f"{scratch_dir}/history"
    first = spark.createDataFrame([row(1, 3, 5.0, 2), row(1, 3, 6.0, 3)], SCHEMAS["plan_snapshots"])
    snapshots.append_new_labels(first, folder)
    snapshots.append_new_labels(first, folder)
    assert table() == [(1, 3, 5.0)]
    later = spark.createDataFrame([row(1, 3, 9.0, 1), row(1, 4, 7.0, 4)], SCHEMAS["plan_snapshots"])
    assert snapshots.append_new_labels(later, folder).count() == 2 and table() == [(1, 3, 5.0), (1, 4, 7.0)]
