"""How long each firm's work lasts if awards come late or if fewer of them are won.

Every contract's first row is read once and reduced to totals per firm and month, apart for open pursuits
and for all else. The scenarios only move and scale these totals, so more of them cost no further scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import weighted_amount
from ledgercast.operators.series import roll_forward
from ledgercast.plans.contracts import AWARDED
from ledgercast.plans.revenue import patch_live_backlog, seasonal_revenue_forecast, shared_ledger
from ledgercast.sources.ledger import anchors
from ledgercast.sources.schedule import first_rows
from ledgercast.sources.tables import read_table

#: Name, months by which awards are late, and share of the expected awards that is won.
SCENARIOS = (("expected", 0, 1.0), ("late", 3, 1.0), ("lean", 0, 0.5), ("late_lean", 3, 0.5))


def expected_awards(schedule: DataFrame, anchor: DataFrame) -> DataFrame:
    """Probable new work per firm and month; ``is_open`` tells pursuits that are still to be awarded."""
    firsts = first_rows(schedule, ["firm_id", "month", "amount", "probability"])
    is_open = F.coalesce((F.col("month") > F.col("anchor")) & (F.col("probability") < AWARDED), F.lit(False))
    return firsts.join(anchor, "firm_id").groupBy("firm_id", "month", is_open.alias("is_open")).agg(
        F.sum(weighted_amount("amount", "probability")).alias("expected")
    )


def backlog_scenarios(
    forecast: DataFrame, patched: DataFrame, awards: DataFrame, scenarios: Sequence[tuple[str, int, float]] = SCENARIOS
) -> DataFrame:
    """The backlog balance of every forecast month under each scenario, beside the expected one.

    The balance is not floored, and an unknown forecast makes it unknown from then on.
    """
    listed = F.array(*[
        F.struct(F.lit(name).alias("scenario"), F.lit(delay).alias("delay"), F.lit(float(share)).alias("share"))
        for name, delay, share in scenarios
    ])
    moved = awards.select("*", F.inline(listed)).groupBy(
        "firm_id", "scenario", F.add_months("month", F.when(F.col("is_open"), F.col("delay")).otherwise(0)).alias("month")
    ).agg(F.sum(F.col("expected") * F.when(F.col("is_open"), F.col("share")).otherwise(1.0)).alias("awards"))
    planned = awards.groupBy("firm_id", "month").agg(F.sum("expected").alias("planned"))
    rows = (
        forecast.select("firm_id", "month", "forecast", F.explode(listed["scenario"]).alias("scenario"))
        .join(planned, ["firm_id", "month"], "left")
        .join(moved, ["firm_id", "scenario", "month"], "left")
        .fillna(0.0, ["planned", "awards"])
        .join(patched.select("firm_id", F.col("backlog").alias("opening")), "firm_id", "left")
    )
    keys = ["firm_id", "scenario"]
    rolled = rows.select(
        *keys, "month", "forecast", "awards", roll_forward("opening", "awards", "forecast", keys).alias("balance"),
        roll_forward("opening", "planned", "forecast", keys).alias("expected_balance"),
    )
    return rolled.select(
        *keys, "month", "forecast", "awards", "balance", (F.col("expected_balance") - F.col("balance")).alias("shortfall"),
        (F.col("balance") <= 0).alias("out_of_work"),
    )


def backlog_scenarios_job(spark: SparkSession, root: str) -> DataFrame:
    current = shared_ledger(spark, root)
    awards = expected_awards(read_table(spark, root, "contract_schedule"), anchors(current))
    patched = patch_live_backlog(current, read_table(spark, root, "live_backlog"))
    return backlog_scenarios(seasonal_revenue_forecast(current), patched, awards)
