"""How much of each firm's open pipeline may be won in the next twelve months.

A pursuit is a contract whose first row lies in the twelve months after the firm's anchor. It is won
whole or lost, by its chance of award and independently of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import months_between_int
from ledgercast.operators.chances import total_percentiles
from ledgercast.sources.ledger import anchors, read_current_ledger
from ledgercast.sources.schedule import first_rows
from ledgercast.sources.tables import read_table


def open_pursuits(schedule: DataFrame, anchor: DataFrame, months: int = 12) -> DataFrame:
    """Contracts that may be awarded in the ``months`` after their firm's anchor, with ``chance`` from 0 to 1."""
    firsts = first_rows(schedule, ["firm_id", "month", "amount", "probability", "bonded"])
    known = firsts.where(F.col("amount").isNotNull() & F.col("probability").between(0, 100))
    near = known.join(anchor, "firm_id").where(months_between_int("month", "anchor").between(1, months))
    return near.select("firm_id", "contract", "month", "amount", "bonded", (F.col("probability") / 100).alias("chance"))


def award_range(pursuits: DataFrame) -> DataFrame:
    """A cautious, a middle and a hopeful figure (10th, 50th and 90th percentile) of what each firm wins."""
    return total_percentiles(pursuits, ["firm_id"], "amount", "chance").withColumnRenamed("wins", "pursuits")


def firm_anchors(spark: SparkSession, root: str) -> DataFrame:
    return anchors(read_current_ledger(spark, root))


def award_range_job(spark: SparkSession, root: str) -> DataFrame:
    return award_range(open_pursuits(read_table(spark, root, "contract_schedule"), firm_anchors(spark, root)))
