"""Plan snapshot history: accounting's 15-month plans, one per firm, kind and closing month.

Snapshots land more than once: labels are rewritten with revised values and
rows are repeated. Two folding policies exist:

* last write wins (:func:`snapshot_history`): the plan with the latest
  ``written_at``; equal times take the greatest plan, compared element by
  element with null lowest. Rows whose label names another month than
  (year, month) are quarantined.
* first write wins (:func:`first_write_history`): the earliest ``written_at``,
  with the same tie rule; later rewrites are ignored.

Both are one aggregation per key whose ``max`` over a struct is combined
map-side, so a key written very many times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import horizon_sum, label_month
from ledgercast.session import cut_lineage
from ledgercast.sources.tables import read_table

KEY = ["firm_id", "kind", "closing_month"]
HORIZONS = 15
HISTORY_COLUMNS = [
    "firm_id", "kind", "closing_month", "plan", "sum12", "sum13", "sum14", "sum15", "written_at",
]


def with_closing_month(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("closing_month", F.make_date("year", "month", F.lit(1)))


def with_sums(df: DataFrame) -> DataFrame:
    """Adds sum12..sum15: sums of the first 12..15 plan values, nulls skipped, 0 if all null."""
    for n in (12, 13, 14, 15):
        df = df.withColumn(f"sum{n}", horizon_sum("plan", n))
    return df


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Last-write-wins history with horizon sums, version counts and status."""
    s = with_closing_month(snapshots)
    s = s.filter(label_month("label").eqNullSafe(F.col("closing_month")))
    versions = s.select(*KEY, "plan").dropDuplicates().groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("int").alias("versions")
    )
    best = s.groupBy(*KEY).agg(F.max(F.struct("written_at", "plan")).alias("top"))
    out = best.select(*KEY, F.col("top.plan").alias("plan"), F.col("top.written_at").alias("written_at"))
    # a left join, which falls away for readers that don't ask for versions or status
    out = with_sums(out.dropna(subset=KEY)).join(versions, KEY, "left")
    return out.select(
        *HISTORY_COLUMNS, "versions",
        F.when(F.col("versions") == 1, F.lit("inserted")).otherwise(F.lit("updated")).alias("status"),
    )


def first_write_history(snapshots: DataFrame) -> DataFrame:
    """First-write-wins history: earliest ``written_at`` per key, greatest plan among ties."""
    s = with_closing_month(snapshots)
    at = F.unix_micros(F.col("written_at").cast("timestamp"))
    best = s.groupBy(*KEY).agg(F.max(F.struct((-at).alias("neg_at"), F.col("plan"), F.col("written_at"))).alias("top"))
    out = best.select(*KEY, F.col("top.plan").alias("plan"), F.col("top.written_at").alias("written_at"))
    return with_sums(out).select(*HISTORY_COLUMNS)


def append_new_labels(snapshots: DataFrame, folder: str) -> DataFrame:
    """Adds the snapshots whose key is new to the history table in ``folder`` and returns the whole table.

    The table is created when it is missing. What is in it stays as it is, so a rerun adds nothing.
    """
    spark, fresh = snapshots.sparkSession, first_write_history(snapshots)
    spark.createDataFrame([], fresh.schema).write.mode("ignore").parquet(folder)
    history = spark.read.schema(fresh.schema).parquet(folder)
    # the new rows are fixed before the table that they were compared with grows
    cut_lineage(fresh.join(history.select(*KEY), KEY, "left_anti").select(*HISTORY_COLUMNS)).write.mode("append").parquet(folder)
    return spark.read.schema(fresh.schema).parquet(folder)


def plan_horizons(history: DataFrame) -> DataFrame:
    """Long form of a history: one row per key and horizon 1..15 with the planned value
    and the month it plans (closing month + horizon)."""
    return history.select(*KEY, F.posexplode("plan").alias("pos", "planned")).select(
        *KEY,
        (F.col("pos") + 1).cast("int").alias("horizon"),
        F.add_months("closing_month", F.col("pos") + 1).alias("target_month"),
        "planned",
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_history(read_table(spark, root, "plan_snapshots"))
