"""Streaming ingest of plan snapshots into the snapshot history (last write wins).

Landed snapshot files are read as a file stream and folded into two tables
partitioned by closing month:

* ``versions``: every distinct (firm, kind, closing month, plan) seen, which
  gives the version count and the inserted / updated status;
* ``history``: one row per (firm, kind, closing month) with the winning plan,
  its horizon sums, versions and status.

Rows whose label names another month are written to ``quarantine``, keyed by
batch id so that a replayed batch overwrites its own quarantine rows. The final
history equals :func:`ledgercast.sources.snapshots.snapshot_history` over all
landed rows, whatever the batching, and a rerun over the same files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgercast.functions.columns import label_month
from ledgercast.session import history_folder
from ledgercast.sources.snapshots import HISTORY_COLUMNS, KEY, with_closing_month, with_sums
from ledgercast.sources.tables import SCHEMAS
from ledgercast.streaming.merge import (
    ensure_table,
    landed_files,
    overwrite_partitions,
    read_partitions,
    touched_values,
)

_PLAN = T.ArrayType(T.DoubleType(), True)
VERSIONS_SCHEMA = T.StructType([
    T.StructField("firm_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("plan", _PLAN), T.StructField("closing_month", T.DateType()),
])
HISTORY_SCHEMA = T.StructType([
    T.StructField("firm_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("plan", _PLAN),
    *[T.StructField(f"sum{n}", T.DoubleType()) for n in (12, 13, 14, 15)],
    T.StructField("written_at", T.TimestampType()), T.StructField("versions", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("closing_month", T.DateType()),
])
OUTPUT_COLUMNS = [*HISTORY_COLUMNS, "versions", "status"]


def fold_snapshot_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Fold one micro-batch of landed snapshot rows into the history under ``folder``."""
    spark = batch.sparkSession
    s = with_closing_month(batch)
    ok = label_month("label").eqNullSafe(F.col("closing_month"))
    (
        s.filter(~ok).withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(f"{folder}/quarantine")
    )
    good = s.filter(ok).select(*KEY, "plan", "written_at")
    months = touched_values(good, "closing_month")
    if not months:
        return

    old_versions = read_partitions(spark, f"{folder}/versions", VERSIONS_SCHEMA, "closing_month", months)
    versions = old_versions.select(*KEY, "plan").unionByName(good.select(*KEY, "plan")).dropDuplicates()
    overwrite_partitions(versions.select(*VERSIONS_SCHEMA.names), f"{folder}/versions", "closing_month")

    counts = (
        read_partitions(spark, f"{folder}/versions", VERSIONS_SCHEMA, "closing_month", months)
        .groupBy(*KEY).agg(F.count(F.lit(1)).cast("int").alias("versions"))
    )
    old = read_partitions(spark, f"{folder}/history", HISTORY_SCHEMA, "closing_month", months)
    candidates = old.select(*KEY, "written_at", "plan").unionByName(good.select(*KEY, "written_at", "plan"))
    best = candidates.groupBy(*KEY).agg(F.max(F.struct("written_at", "plan")).alias("top")).select(
        *KEY, F.col("top.plan").alias("plan"), F.col("top.written_at").alias("written_at")
    )
    merged = with_sums(best).join(counts, KEY).withColumn(
        "status", F.when(F.col("versions") == 1, F.lit("inserted")).otherwise(F.lit("updated"))
    )
    overwrite_partitions(merged.select(*HISTORY_SCHEMA.names), f"{folder}/history", "closing_month")


def start_snapshot_ingest(
    spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start folding the snapshot files at ``source`` into the tables under ``folder``.

    Runs until the files present at start are processed; the stream checkpoint
    under ``folder`` remembers which files were folded, so a restart resumes.
    """
    ensure_table(spark, f"{folder}/versions", VERSIONS_SCHEMA, "closing_month")
    ensure_table(spark, f"{folder}/history", HISTORY_SCHEMA, "closing_month")
    reader = spark.readStream.schema(SCHEMAS["plan_snapshots"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, i: fold_snapshot_batch(df, i, folder))
        .option("checkpointLocation", f"{folder}/_stream")
        .trigger(availableNow=True)
        .start()
    )


def read_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/history").select(*OUTPUT_COLUMNS)


def ingest_plan_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Fold the landed plan snapshots under ``root`` into the history and return it."""
    folder = history_folder(spark, "ingest_plan_snapshots")
    start_snapshot_ingest(spark, landed_files(root, "plan_snapshots"), folder).awaitTermination()
    return read_snapshot_history(spark, folder)
