"""What each region faces over the next twelve months, from the reports of its firms.

The reports are made per firm first and brought to one row per firm and month. One aggregation over
grouping sets then gives both the regions and the total, so the regions add up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.plans import revenue
from ledgercast.sources.ledger import anchors
from ledgercast.sources.schedule import probable_new_work, read_schedule
from ledgercast.sources.tables import read_table


def region_outlook(
    backlog: DataFrame, capacity: DataFrame, staffing: DataFrame, firms: DataFrame, latest_anchor: DataFrame
) -> DataFrame:
    """Totals per region and month, and per month over all firms (``level`` all).

    ``latest_anchor`` has one row with the latest ``anchor`` of any firm; the twelve months after it are
    shown. A firm counts in the months that its backlog projection forecasts. Firms that are not in
    ``firms`` have a region of their own, null.
    """
    ahead = F.months_between("month", "anchor")
    rows = backlog.where("kind = 'forecast'").crossJoin(F.broadcast(latest_anchor)).where(ahead.between(1, revenue.FORECAST_MONTHS))
    people = staffing.groupBy("firm_id", "month").agg(F.sum("head_count").alias("head_count"))
    joined = (
        rows.join(firms.select("firm_id", "region"), "firm_id", "left")
        .join(capacity.select("firm_id", "month", "bonded_forecast", "capacity"), ["firm_id", "month"], "left")
        .join(people, ["firm_id", "month"], "left")
        .select("region", "month", "forecast", "probable", "projected_backlog", "bonded_forecast", "capacity", "head_count")
    )
    region, month = F.col("region"), F.col("month")
    return joined.groupingSets([[region, month], [month]], region, month).agg(
        F.when(F.grouping("region") == 1, "all").otherwise("region").alias("level"),
        F.count("*").alias("firms"),
        F.sum("forecast").alias("forecast"), F.sum("probable").alias("probable"),
        F.sum("projected_backlog").alias("projected_backlog"),
        F.count_if(F.col("projected_backlog").isNull()).alias("unknown_backlog"),
        F.sum("bonded_forecast").alias("bonded_forecast"),
        F.count_if(F.col("capacity") < 0).alias("over_limit"),
        F.sum("head_count").alias("head_count"),
    ).select(
        "level", "region", "month", "firms", "forecast", "probable", "projected_backlog", "unknown_backlog",
        "bonded_forecast", "over_limit", "head_count",
    )


def region_outlook_job(spark: SparkSession, root: str) -> DataFrame:
    current, schedule, firms = revenue.shared_ledger(spark, root), read_schedule(spark, root), read_table(spark, root, "firms")
    forecast, anchor = revenue.seasonal_revenue_forecast(current), anchors(current)
    backlog = revenue.backlog_projection(
        current, revenue.patch_live_backlog(current, read_table(spark, root, "live_backlog")), forecast, probable_new_work(schedule)
    )
    capacity = revenue.bonding_capacity(revenue.bonded_revenue_split(forecast, schedule), schedule, anchor, firms)
    staffing = revenue.staffing_demand(schedule, anchor, read_table(spark, root, "staff_ratios"))
    return region_outlook(backlog, capacity, staffing, firms, anchor.agg(F.max("anchor").alias("anchor")))
