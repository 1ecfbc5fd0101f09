"""How likely each firm is to exceed its surety ceiling as it wins bonded work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.operators.chances import limit_risks
from ledgercast.plans.awards import firm_anchors, open_pursuits
from ledgercast.plans.revenue import read_bonding_capacity
from ledgercast.sources.tables import read_table

#: Part of the ceiling by which a total of awards may be misjudged.
REACH = 0.001


def surety_breach_risk(capacity: DataFrame, pursuits: DataFrame) -> DataFrame:
    """Per firm and month: bonded pursuits so far, what they are expected to bring, and the chance that the
    awards won by then exceed the capacity left. An unknown capacity has no chance."""
    reach = F.greatest(REACH * F.col("ceiling"), F.lit(1e-6) * F.abs("capacity"), F.lit(0.01))
    limits = capacity.select("firm_id", "month", "ceiling", F.col("capacity").alias("limit"), reach.alias("reach"))
    risks = limit_risks(limits, pursuits.where("bonded"), "firm_id", "month", "amount", "chance")
    return risks.select(
        "firm_id", "month", "ceiling", F.col("limit").alias("capacity"), F.col("wins").alias("pursuits"), "expected",
        F.col("risk").alias("breach_chance"),
    )


def surety_breach_risk_job(spark: SparkSession, root: str) -> DataFrame:
    pursuits = open_pursuits(read_table(spark, root, "contract_schedule"), firm_anchors(spark, root))
    return surety_breach_risk(read_bonding_capacity(spark, root), pursuits)
