"""Every restatement of the books, with the dates between which it was valid.

The ledger feed is append-only: a month that is loaded again with other figures is a restatement.
Each one becomes a version, so that a past report can be explained or repeated from the figures of
its day. Exact repeats go before the shuffle; what is left of a firm's month is its restatements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.session import run_folder
from ledgercast.sources.ledger import CARRIED, MEASURES, RAW_COLUMNS, parse_ledger
from ledgercast.sources.tables import read_table

SHOWN = ["revenue", "new_work", "backlog", "profit"]


def ledger_loads(raw: DataFrame) -> DataFrame:
    """Distinct loads of each firm's month; ``reason`` says why a load cannot be placed, else null."""
    loads = parse_ledger(raw.select(*RAW_COLUMNS)).select(
        "firm_id", F.col("month_start").alias("month"), F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        *MEASURES, *CARRIED, F.when(F.col("month_start").isNull(), F.col("month")).alias("month_text"),
    )
    loads = loads.distinct().repartition("firm_id", "month", "month_text")
    at_once = F.count("*").over(Window.partitionBy("firm_id", "month", "month_text", "loaded_at"))
    return loads.withColumn(
        "reason", F.when(F.col("month").isNull(), "unparsable month").when(at_once > 1, "differing loads of one moment")
    )


def ledger_versions(loads: DataFrame) -> DataFrame:
    """One row per version of a firm's month. A load with unchanged figures opens no version."""
    placed = loads.where("reason IS NULL")
    in_order = Window.partitionBy("firm_id", "month", "month_text").orderBy("loaded_at")
    figures = F.struct(*MEASURES, *CARRIED)
    opened = placed.withColumn("opens", ~figures.eqNullSafe(F.lag(figures).over(in_order))).where("opens")
    valid_to = F.lead("loaded_at").over(in_order)
    return opened.select(
        "firm_id", "month", F.row_number().over(in_order).alias("version"),
        F.col("loaded_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
        *SHOWN,
        *[(F.col(c) - F.lag(c).over(in_order)).alias(f"{c}_change") for c in ("revenue", "profit")],
    )


def ledger_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the versions and the loads set aside into this run's folder; returns the versions."""
    folder = run_folder(spark, "ledger_versions")
    loads = ledger_loads(read_table(spark, root, "firm_ledger"))
    loads.where("reason IS NOT NULL").write.parquet(f"{folder}/quarantine")
    ledger_versions(loads).write.parquet(f"{folder}/versions")
    return spark.read.parquet(f"{folder}/versions")
