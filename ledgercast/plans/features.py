"""Revenue model features from the current ledger.

One row per firm and month: last month's revenue, trailing 12-row windows and
forward 12/15-row targets. Windows are computed over every ledger month before
any row is dropped, then months without recorded revenue (0) are removed and the
latest remaining month takes the live backlog total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.operators.series import forward_sum, shift, trailing
from ledgercast.plans.revenue import patch_live_backlog
from ledgercast.sources.ledger import read_current_ledger
from ledgercast.sources.tables import read_table

FEATURES = ["last_month_revenue", "rolling_revenue", "rolling_new_work", "rolling_backlog"]
TARGET = "revenue"
FEATURE_COLUMNS = [
    "firm_id", "month", "year", "month_of_year", "revenue", "new_work", "backlog",
    "last_month_revenue", "rolling_revenue", "rolling_new_work", "rolling_backlog", "next12", "next15",
]


def ledger_revenue_features(current: DataFrame, live: DataFrame) -> DataFrame:
    keys = ["firm_id"]
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    feats = current.select(
        "firm_id", "month", "revenue", "new_work", "backlog",
        shift("revenue", 1, keys).alias("last_month_revenue"),
        trailing("revenue", 12, keys).alias("rolling_revenue"),
        trailing("new_work", 12, keys).alias("rolling_new_work"),
        trailing("backlog", 12, keys, agg="avg").alias("rolling_backlog"),
        forward_sum("revenue", 12, keys).alias("next12"),
        forward_sum("revenue", 15, keys).alias("next15"),
        pos.alias("pos"),
    )
    feats = feats.withColumn("next12", F.when(F.col("pos") >= 12, F.col("next12"))).withColumn(
        "next15", F.when(F.col("pos") >= 15, F.col("next15"))
    )
    kept = feats.filter(F.col("revenue").isNull() | (F.col("revenue") != 0))
    latest = F.max("month").over(Window.partitionBy("firm_id"))
    live_total = patch_live_backlog(current, live).select("firm_id", "live_backlog")
    out = kept.withColumn("latest", latest).join(live_total, "firm_id", "left")
    out = out.withColumn(
        "backlog",
        F.when(
            (F.col("month") == F.col("latest")) & F.col("live_backlog").isNotNull(), F.col("live_backlog")
        ).otherwise(F.col("backlog")),
    )
    return out.select(
        "firm_id", "month",
        F.year("month").alias("year"), F.month("month").alias("month_of_year"),
        "revenue", "new_work", "backlog", *FEATURES, "next12", "next15",
    )


def revenue_model_rows(features: DataFrame) -> DataFrame:
    """Rows fit for the monthly revenue model: revenue present and not the December marker,
    every feature present."""
    cond = F.col("revenue").isNotNull() & (F.col("revenue") != 1)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return features.filter(cond)


def ledger_revenue_features_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_revenue_features(read_current_ledger(spark, root), read_table(spark, root, "live_backlog"))


def read_model_rows(spark: SparkSession, root: str) -> DataFrame:
    return revenue_model_rows(ledger_revenue_features_job(spark, root))
