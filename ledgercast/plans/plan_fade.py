"""How accounting's plan for a month faded while the month came closer, and what was booked in the end.

A month is planned at most once from each of the fifteen months before it, so all plans for a month fit
in one short array. It is sorted and read inside its row, without a window over the exploded plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.sources.ledger import read_current_ledger
from ledgercast.sources.plan_archive import read_complete_history
from ledgercast.sources.snapshots import HORIZONS


def booked_figures(current: DataFrame) -> DataFrame:
    """Revenue and profit of every month that is not a placeholder: firm_id, kind, month, actual."""
    figures = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("actual")) for kind in ("revenue", "profit")])
    return current.where("NOT is_placeholder").select("firm_id", "month", F.inline(figures))


def _cut(plans: Column) -> Column:
    """The greatest fall from one plan to the next and when it came; the earliest of equal ones."""
    falls = F.transform(F.slice(plans, 2, HORIZONS), lambda later, k: F.struct(
        (F.get(plans, k)["value"] - later["value"]).alias("fall"), (-F.unix_date(later["at"])).alias("age"), later["at"].alias("at"),
    ))
    return F.array_max(F.filter(falls, lambda f: f["fall"] > 0))


def plan_fade(history: DataFrame, current: DataFrame) -> DataFrame:
    """Per firm, kind and planned month: first and last plan, the largest cut, and the booked figure.

    Months that are not closed yet have no ``actual``.
    """
    planned = history.select("firm_id", "kind", "closing_month", F.posexplode(F.slice("plan", 1, HORIZONS)).alias("at", "value"))
    plans = planned.where("value IS NOT NULL").groupBy(
        "firm_id", "kind", F.add_months("closing_month", F.col("at") + 1).alias("month")
    ).agg(F.sort_array(F.collect_list(F.struct(F.col("closing_month").alias("at"), "value"))).alias("versions"))
    faded = plans.select(
        "firm_id", "kind", "month", F.size("versions").cast("long").alias("plans"),
        F.get("versions", F.lit(0))["value"].alias("first_plan"), F.element_at("versions", -1)["value"].alias("last_plan"),
        _cut(F.col("versions")).alias("cut"),
    )
    return faded.join(booked_figures(current), ["firm_id", "kind", "month"], "left").select(
        "firm_id", "kind", "month", "plans", "first_plan", "last_plan",
        (F.col("first_plan") - F.col("last_plan")).alias("fade"),
        F.coalesce("cut.fall", F.lit(0.0)).alias("largest_cut"), F.col("cut.at").alias("cut_at"),
        "actual", (F.col("last_plan") - F.col("actual")).alias("miss"),
    )


def plan_fade_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_fade(read_complete_history(spark, root), read_current_ledger(spark, root))
