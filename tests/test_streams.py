"""Streaming jobs: final tables match the batch definition whatever the batching;
reruns and restarts change nothing."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgercast.reference_sql import reference_sql
from ledgercast.sources.ledger import write_ledger_table
from ledgercast.sources.snapshots import snapshot_history
from ledgercast.sources.tables import SCHEMAS, read_table
from ledgercast.streaming import region_revenue, snapshots
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_stream_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = snapshots.ingest_plan_snapshots_job(spark, root)
    assert_same(got, reference_sql("streaming/ingest_plan_snapshots.sql"), root,
                ["firm_id", "kind", "closing_month"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_region_stream_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = region_revenue.region_revenue_stream_job(spark, root)
    assert_same(got, reference_sql("streaming/region_revenue_stream.sql"), root, ["region", "month"])


def _land_in_pieces(src: str, dest: str, pieces: int) -> None:
    """Write the rows of ``src`` as ``pieces`` files in arrival order."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // pieces)
    for i in range(pieces):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_stream_in_batches_then_rerun(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land_in_pieces(os.path.join(odd, "plan_snapshots.parquet"), landing, 5)
    folder = os.path.join(scratch_dir, "history")
    snapshots.start_snapshot_ingest(spark, landing, folder, files_per_batch=2).awaitTermination()
    first = _rows(snapshots.read_snapshot_history(spark, folder))
    expected = _rows(snapshot_history(read_table(spark, odd, "plan_snapshots")))
    assert first == expected
    # A restart from the same checkpoint finds no new files and changes nothing.
    snapshots.start_snapshot_ingest(spark, landing, folder, files_per_batch=2).awaitTermination()
    assert _rows(snapshots.read_snapshot_history(spark, folder)) == first
    # Replaying a batch that was already folded (as after a crash before commit) is harmless.
    batch = spark.read.parquet(os.path.join(landing, "part-001.parquet"))
    snapshots.fold_snapshot_batch(batch, 1, folder)
    assert _rows(snapshots.read_snapshot_history(spark, folder)) == first


def test_region_stream_in_batches_then_replay(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land_in_pieces(os.path.join(odd, "firm_ledger.parquet"), landing, 4)
    folder = os.path.join(scratch_dir, "region")
    firms = read_table(spark, odd, "firms")
    region_revenue.start_region_stream(spark, landing, folder, firms, files_per_batch=1).awaitTermination()
    first = region_revenue.read_region_totals(spark, folder)
    assert_same(first, reference_sql("streaming/region_revenue_stream.sql"), odd, ["region", "month"])
    first_rows = _rows(first)
    batch = spark.read.parquet(os.path.join(landing, "part-002.parquet"))
    region_revenue.fold_ledger_batch(batch, 2, folder, firms)
    assert _rows(region_revenue.read_region_totals(spark, folder)) == first_rows


def test_region_totals_go_when_a_revision_leaves_nothing_to_count(spark, scratch_dir):
    # Made-up ledger loads of one firm and month: revenue 5, then revised to 0.
    def load(revenue: float, day: int):
        row = {"firm_id": 1, "month": "2020-03", "revenue": revenue, "loaded_at": datetime(2020, 4, day)}
        schema = SCHEMAS["firm_ledger"]
        return spark.createDataFrame([tuple(row.get(name) for name in schema.names)], schema)

    firms = spark.createDataFrame([(1, "West")], "firm_id long, region string")
    landing, folder = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "region")
    for day, revenue, months in ((1, 5.0, 1), (2, 0.0, 0)):
        load(revenue, day).write.mode("append").parquet(landing)
        region_revenue.start_region_stream(spark, landing, folder, firms).awaitTermination()
        assert region_revenue.read_region_totals(spark, folder).count() == months


def test_a_large_month_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(400_000).select("id", F.lit("2020-01-01").cast("date").alias("month"), F.rand(1).alias("x"))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        write_ledger_table(rows.repartition(8), f"{scratch_dir}/ledger")
    finally:
        for key in sizes:
            spark.conf.unset(key)
    written = spark.read.parquet(f"{scratch_dir}/ledger")
    assert written.count() == 400_000 and len(written.inputFiles()) > 1
