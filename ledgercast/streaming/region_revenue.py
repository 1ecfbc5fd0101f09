"""Streaming regional totals of revenue, new work and backlog from the ledger feed.

Ledger loads arrive as files. Each micro-batch is merged into two tables
partitioned by month:

* ``rows``: every distinct raw ledger row seen, so that a later revision can
  replace an earlier load of the same firm-month and exact repeats count once;
* ``totals``: per (region, month) the firms, revenue, new work and backlog of
  the current ledger (newest load per firm-month), placeholder months left out.

Only the months a batch touches are recomputed and rewritten, and a replayed
batch rewrites the same partitions with the same rows, so a restart from the
stream checkpoint neither loses nor double counts a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgercast.session import run_folder
from ledgercast.sources.ledger import RAW_COLUMNS, load_current_ledger, parse_ledger
from ledgercast.sources.tables import SCHEMAS, read_table
from ledgercast.streaming.merge import (
    ensure_table,
    landed_files,
    overwrite_partitions,
    read_partitions,
    touched_values,
)

ROWS_SCHEMA = T.StructType(
    [f for f in SCHEMAS["firm_ledger"].fields] + [T.StructField("month_start", T.DateType())]
)
TOTALS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("firms", T.LongType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("new_work", T.DoubleType()),
    T.StructField("backlog", T.DoubleType()), T.StructField("month", T.DateType()),
])
OUTPUT_COLUMNS = ["region", "month", "firms", "revenue", "new_work", "backlog"]


def region_totals(current: DataFrame, firms: DataFrame) -> DataFrame:
    """Per (region, month) totals of current-ledger months whose revenue is not a marker.

    Firms missing from ``firms`` fall under a null region, which is its own group.
    """
    rows = current.filter(~F.col("is_placeholder")).join(
        firms.select("firm_id", "region"), "firm_id", "left"
    )
    return rows.groupBy("region", "month").agg(
        F.count_distinct("firm_id").alias("firms"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("new_work"), F.lit(0.0)).alias("new_work"),
        F.coalesce(F.sum("backlog"), F.lit(0.0)).alias("backlog"),
    )


def fold_ledger_batch(batch: DataFrame, batch_id: int, folder: str, firms: DataFrame) -> None:
    """Merge one micro-batch of raw ledger rows and refresh the totals of the months it touches."""
    spark = batch.sparkSession
    parsed = parse_ledger(batch.select(*RAW_COLUMNS)).filter(F.col("month_start").isNotNull())
    months = touched_values(parsed, "month_start")
    if not months:
        return
    old = read_partitions(spark, f"{folder}/rows", ROWS_SCHEMA, "month_start", months)
    merged = old.unionByName(parsed.select(*ROWS_SCHEMA.names)).dropDuplicates(RAW_COLUMNS)
    overwrite_partitions(merged.select(*ROWS_SCHEMA.names), f"{folder}/rows", "month_start")

    rows = read_partitions(spark, f"{folder}/rows", ROWS_SCHEMA, "month_start", months)
    current = load_current_ledger(rows.select(*RAW_COLUMNS)).current
    totals = region_totals(current, firms).select(*TOTALS_SCHEMA.names)
    # A revision can leave a month without totals. A row without a firm count stands for each
    # month of the batch, so that such a month's earlier totals are replaced too.
    touched = spark.createDataFrame([(m,) for m in months], "month date")
    overwrite_partitions(totals.unionByName(touched, allowMissingColumns=True), f"{folder}/totals", "month")


def start_region_stream(
    spark: SparkSession, source: str, folder: str, firms: DataFrame, files_per_batch: int | None = None
) -> StreamingQuery:
    """Fold the ledger files at ``source`` into the tables under ``folder`` until caught up."""
    ensure_table(spark, f"{folder}/rows", ROWS_SCHEMA, "month_start")
    ensure_table(spark, f"{folder}/totals", TOTALS_SCHEMA, "month")
    reader = spark.readStream.schema(SCHEMAS["firm_ledger"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, i: fold_ledger_batch(df, i, folder, firms))
        .option("checkpointLocation", f"{folder}/_stream")
        .trigger(availableNow=True)
        .start()
    )


def read_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{folder}/totals")
    return totals.filter(F.col("firms").isNotNull()).select(*OUTPUT_COLUMNS)


def region_revenue_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed ledger under ``root`` into fresh regional totals and return them."""
    folder = run_folder(spark, "region_revenue_stream")
    firms = read_table(spark, root, "firms")
    start_region_stream(spark, landed_files(root, "firm_ledger"), folder, firms).awaitTermination()
    return read_region_totals(spark, folder)
