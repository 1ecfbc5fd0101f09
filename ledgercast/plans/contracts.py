"""Work in progress: how far each awarded contract is at its firm's latest close.

The schedule is reduced to one row per contract and month, and only then joined with the firms'
closing months, so a firm with very many schedule rows or repeats is cut down before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import ALL_SEGMENT_CODES
from ledgercast.sources.ledger import anchors, read_current_ledger
from ledgercast.sources.schedule import read_schedule

AWARDED = 100
TERMS = ["amount", "bonded", "probability", "segment_no"]


def work_in_progress(schedule: DataFrame, anchor: DataFrame) -> DataFrame:
    """Earned and remaining revenue, progress and status of every awarded contract.

    ``schedule`` has segment codes; ``anchor`` has each firm's latest recorded month. The newest of the
    rows for one month counts, and a contract's terms are those of its newest row. Work is awarded if
    its probability there is null or 100.
    """
    codes = F.array(*map(F.lit, ALL_SEGMENT_CODES))
    # numbers instead of codes, because only fixed-width values are aggregated by hash
    numbered = schedule.withColumn("segment_no", F.array_position(codes, F.col("segment_code")).cast("int"))
    months = numbered.groupBy("firm_id", "contract", "month").agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in [*TERMS, "scheduled_revenue"]]
    )
    closed = F.col("month") <= F.col("anchor")
    contracts = months.join(anchor, "firm_id").groupBy("firm_id", "contract", "anchor").agg(
        *[F.max_by(c, "seq").alias(c) for c in TERMS],
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.coalesce(F.sum(F.when(closed, F.col("scheduled_revenue"))), F.lit(0.0)).alias("earned"),
        F.coalesce(F.sum(F.when(~closed, F.col("scheduled_revenue"))), F.lit(0.0)).alias("remaining"),
    )
    return contracts.where(F.coalesce("probability", F.lit(AWARDED)) == AWARDED).select(
        "firm_id", "contract", F.get(codes, F.col("segment_no") - 1).alias("segment_code"), "bonded",
        "first_month", "last_month",
        F.when(F.col("first_month") > F.col("anchor"), "not_started")
        .when(F.col("last_month") <= F.col("anchor"), "finished").otherwise("active").alias("status"),
        "amount", "earned", "remaining",
        F.try_divide(100 * F.col("earned"), F.col("earned") + F.col("remaining")).alias("percent_complete"),
        F.round(F.col("amount") - F.col("earned") - F.col("remaining"), 2).alias("unscheduled"),
    )


def work_in_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return work_in_progress(read_schedule(spark, root), anchors(read_current_ledger(spark, root)))
