"""How much of the revenue forecast is under contract, and how much must still be found.

The schedule is reduced to one row per contract and month before anything else. A contract then has as
many rows as it has months, so one window per contract finds its current chance of award.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.plans.contracts import AWARDED
from ledgercast.plans.revenue import seasonal_revenue_forecast
from ledgercast.sources.ledger import read_current_ledger
from ledgercast.sources.tables import read_table


def scheduled_work(schedule: DataFrame) -> DataFrame:
    """Per firm and month: revenue scheduled for awarded work, and for open pursuits by their chance of award.

    The newest of the rows for one contract and month counts. A contract is awarded if the probability
    of its newest row is null or 100.
    """
    months = schedule.groupBy("firm_id", "contract", "month").agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in ("probability", "scheduled_revenue")]
    )
    newest = F.max_by("probability", "seq").over(Window.partitionBy("firm_id", "contract"))
    chance = F.coalesce("chance", F.lit(AWARDED))
    return months.withColumn("chance", newest).groupBy("firm_id", "month").agg(
        F.sum(F.when(chance == AWARDED, F.col("scheduled_revenue"))).alias("contracted"),
        F.sum(F.when((chance >= 0) & (chance < AWARDED), F.col("scheduled_revenue") * chance / 100)).alias("pursued"),
    )


def revenue_coverage(forecast: DataFrame, work: DataFrame) -> DataFrame:
    """Every forecast month split into contracted, pursued and still to find; the three add up to the forecast."""
    rows = forecast.select("firm_id", "month", "forecast").join(work, ["firm_id", "month"], "left").fillna(
        0.0, ["contracted", "pursued"]
    )
    return rows.select(
        "*", (F.col("forecast") - F.col("contracted") - F.col("pursued")).alias("to_find"),
        F.try_divide("contracted", "forecast").alias("coverage"),
    )


def revenue_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    forecast = seasonal_revenue_forecast(read_current_ledger(spark, root))
    return revenue_coverage(forecast, scheduled_work(read_table(spark, root, "contract_schedule")))
