"""Revenue planning reports: the seasonal revenue forecast and what it drives.

Each report is a ``DataFrame -> DataFrame`` function over many firms at once,
plus a ``*_job(spark, root)`` entry that reads the landed tables under ``root``.

* The forecast projects each firm's revenue for the 12 months after its anchor
  (latest month with recorded revenue) from the same calendar month's latest
  value and mean growth.
* Backlog rolls forward: previous balance less forecast revenue plus probable
  new work from the contract schedule.
* Segment and bonded splits apportion the forecast by scheduled revenue; the
  bonded part draws down surety capacity; active jobs times people-per-job
  ratios give staffing demand.

Shuffles: the current ledger is partitioned by firm once and every per-firm
window reuses it; schedule inputs are reduced by (firm, month, segment) with
map-side combining before any join, so a very large firm costs one more group
per month, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.functions.columns import ALL_SEGMENT_CODES, segment_code
from ledgercast.operators.series import month_steps, roll_forward, running_sum, share_of_total, take_last
from ledgercast.session import cut_lineage
from ledgercast.sources.ledger import read_current_ledger, recorded_months
from ledgercast.sources.schedule import is_active, probable_new_work, read_schedule
from ledgercast.sources.tables import read_table

DEFAULT_BONDING_CEILING = 700_000_000.0
FORECAST_MONTHS = 12
ACTUAL_MONTHS = 6


# ---------------------------------------------------------------- forecast


def seasonal_revenue_forecast(current: DataFrame, steps: int = FORECAST_MONTHS) -> DataFrame:
    """Revenue for the ``steps`` months after each firm's anchor.

    base = revenue of the latest recorded month of the same calendar month;
    mean_growth = mean month-over-year growth of that calendar month
    (revenue / previous recorded row of that calendar month - 1);
    forecast = base * (1 + mean_growth).
    """
    kept = recorded_months(current).select(
        "firm_id", "month", "revenue", F.month("month").alias("moy")
    )
    same_moy = Window.partitionBy("firm_id", "moy").orderBy("month")
    kept = kept.withColumn(
        "growth", F.try_divide(F.col("revenue"), F.lag("revenue").over(same_moy)) - F.lit(1.0)
    )
    stats = kept.groupBy("firm_id", "moy").agg(
        F.max_by("revenue", "month").alias("base"), F.avg("growth").alias("mean_growth")
    )
    anchor = kept.groupBy("firm_id").agg(F.max("month").alias("anchor"))
    future = month_steps(anchor, "anchor", steps).withColumn("moy", F.month("month"))
    return future.join(stats, ["firm_id", "moy"], "left").select(
        "firm_id",
        "month",
        F.col("step").cast("int").alias("step"),
        "base",
        "mean_growth",
        (F.col("base") * (F.lit(1.0) + F.col("mean_growth"))).alias("forecast"),
    )


def recent_actuals(current: DataFrame, n: int = ACTUAL_MONTHS) -> DataFrame:
    """The ``n`` latest recorded months of each firm (all at or before its anchor)."""
    return take_last(recorded_months(current), n, ["firm_id"])


def revenue_timeline(current: DataFrame, forecast: DataFrame | None = None) -> DataFrame:
    """Six actual months followed by the forecast months, one timeline per firm."""
    forecast = forecast if forecast is not None else seasonal_revenue_forecast(current)
    firms = forecast.select("firm_id").distinct()
    actual = recent_actuals(current).join(firms, "firm_id", "left_semi").select(
        "firm_id", "month", F.lit("actual").alias("kind"),
        F.col("revenue").alias("actual"), F.lit(None).cast("double").alias("forecast"),
        F.lit(None).cast("double").alias("cumulative_forecast"),
    )
    fut = forecast.select(
        "firm_id", "month", F.lit("forecast").alias("kind"),
        F.lit(None).cast("double").alias("actual"), "forecast",
        running_sum("forecast", ["firm_id"]).alias("cumulative_forecast"),
    )
    return actual.unionByName(fut)


# ---------------------------------------------------------------- backlog


def patch_live_backlog(current: DataFrame, live: DataFrame) -> DataFrame:
    """Each firm's anchor-month backlog, replaced by the live backlog total when there is one.

    The live total sums the lines whose ``sort`` is not 2, skipping nulls.
    """
    kept = recorded_months(current)
    anchor = kept.groupBy("firm_id").agg(
        F.max("month").alias("anchor_month"),
        F.max_by("backlog", "month").alias("ledger_backlog"),
    )
    lines = (
        live.filter(F.col("sort") != 2)
        .groupBy("firm_id")
        .agg(F.sum("backlog").alias("live_backlog"), F.count(F.lit(1)).alias("lines"))
    )
    return anchor.join(lines, "firm_id", "left").select(
        "firm_id", "anchor_month", "ledger_backlog", "live_backlog",
        F.coalesce("live_backlog", "ledger_backlog").alias("backlog"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


def actual_backlog(current: DataFrame, patched: DataFrame) -> DataFrame:
    """Backlog of the six latest recorded months, the anchor's taken from ``patched``."""
    p = patched.select("firm_id", "anchor_month", F.col("backlog").alias("patched"))
    return recent_actuals(current).join(p, "firm_id").select(
        "firm_id", "month",
        F.when(F.col("month") == F.col("anchor_month"), F.col("patched"))
        .otherwise(F.col("backlog")).alias("backlog"),
        "anchor_month",
    )


def backlog_projection(
    current: DataFrame,
    patched: DataFrame,
    forecast: DataFrame,
    probable: DataFrame,
) -> DataFrame:
    """Six actual backlog months, then balance = previous - forecast + same-month probable work.

    ``probable`` is probable new work per firm, month and segment; it is summed over
    segments. The balance is unfloored and nulls propagate; ``projected_backlog`` is
    the balance floored at 0 for display.
    """
    actual = actual_backlog(current, patched).join(
        forecast.select("firm_id").distinct(), "firm_id", "left_semi"
    )
    prob = probable.groupBy("firm_id", "month").agg(F.sum("probable").alias("probable"))
    opening = patched.select("firm_id", F.col("backlog").alias("opening"))
    fut = (
        forecast.select("firm_id", "month", "forecast")
        .join(prob, ["firm_id", "month"], "left")
        .withColumn("probable", F.coalesce("probable", F.lit(0.0)))
        .join(opening, "firm_id", "left")
    )
    balance = roll_forward("opening", "probable", "forecast", ["firm_id"])
    fut = fut.select(
        "firm_id", "month", F.lit("forecast").alias("kind"),
        F.lit(None).cast("double").alias("backlog"), "forecast", "probable",
        balance.alias("balance"),
    ).withColumn("projected_backlog", F.greatest(F.col("balance"), F.lit(0.0)))
    fut = fut.withColumn(
        "projected_backlog", F.when(F.col("balance").isNotNull(), F.col("projected_backlog"))
    )
    act = actual.select(
        "firm_id", "month", F.lit("actual").alias("kind"), "backlog",
        *[F.lit(None).cast("double").alias(x) for x in ("forecast", "probable", "balance", "projected_backlog")],
    )
    return act.unionByName(fut)


# ---------------------------------------------------------------- splits


def segment_revenue_split(forecast: DataFrame, schedule: DataFrame) -> DataFrame:
    """Forecast split across segments by their share of the month's scheduled revenue.

    Firm-months without schedule rows give no rows. Where the total is not 0 the
    shares sum to 1 and the segment forecasts sum to the forecast.
    """
    sched = (
        schedule.filter(F.col("segment_code").isNotNull())
        .groupBy("firm_id", "month", "segment_code")
        .agg(F.sum("scheduled_revenue").alias("scheduled"))
    )
    joined = forecast.select("firm_id", "month", "forecast").join(sched, ["firm_id", "month"])
    share = share_of_total("scheduled", ["firm_id", "month"])
    return joined.select(
        "firm_id", "month", "segment_code", "scheduled", share.alias("share"), "forecast"
    ).withColumn("segment_forecast", F.col("forecast") * F.col("share"))


def bonded_revenue_split(forecast: DataFrame, schedule: DataFrame) -> DataFrame:
    """Forecast split into bonded and unbonded parts by scheduled revenue.

    Two rows per firm-month that has schedule rows with a bond flag; a side with no
    rows has scheduled 0.
    """
    flagged = schedule.filter(F.col("bonded").isNotNull())
    sides = flagged.groupBy("firm_id", "month").agg(
        F.count_if(F.col("bonded")).alias("n_true"),
        F.count_if(~F.col("bonded")).alias("n_false"),
        F.sum(F.when(F.col("bonded"), F.col("scheduled_revenue"))).alias("s_true"),
        F.sum(F.when(~F.col("bonded"), F.col("scheduled_revenue"))).alias("s_false"),
    )
    sides = sides.select(
        "firm_id", "month",
        F.when(F.col("n_true") > 0, F.col("s_true")).otherwise(F.lit(0.0)).alias("s_true"),
        F.when(F.col("n_false") > 0, F.col("s_false")).otherwise(F.lit(0.0)).alias("s_false"),
    )
    joined = forecast.select("firm_id", "month", "forecast").join(sides, ["firm_id", "month"])
    total = F.col("s_true") + F.col("s_false")
    both = joined.select(
        "firm_id", "month", "forecast", total.alias("total"),
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("bonded"), F.col("s_true").alias("scheduled")),
                F.struct(F.lit(False).alias("bonded"), F.col("s_false").alias("scheduled")),
            )
        ).alias("side"),
    )
    return both.select(
        "firm_id", "month", "side.bonded", "side.scheduled",
        F.try_divide(F.col("side.scheduled"), F.col("total")).alias("share"),
        "forecast",
    ).withColumn("part_forecast", F.col("forecast") * F.col("share"))


def bonding_capacity(
    bonded_split: DataFrame,
    schedule: DataFrame,
    anchor: DataFrame,
    firms: DataFrame,
    default_ceiling: float = DEFAULT_BONDING_CEILING,
) -> DataFrame:
    """Bonded backlog drawn down by bonded forecast revenue, and the surety capacity left.

    opening = bonded schedule backlog in the anchor month; bonded_backlog = opening -
    running bonded forecast; capacity = ceiling - bonded_backlog. No floor, no new work.
    """
    opening = (
        schedule.filter(F.col("bonded") == F.lit(True))
        .groupBy("firm_id", "month")
        .agg(F.sum("backlog").alias("opening"))
        .join(anchor.select("firm_id", F.col("anchor").alias("month")), ["firm_id", "month"])
        .select("firm_id", "opening")
    )
    rows = bonded_split.filter(F.col("bonded")).select(
        "firm_id", "month", F.col("part_forecast").alias("bonded_forecast")
    )
    ceilings = firms.select("firm_id", "bonding_ceiling")
    out = rows.join(opening, "firm_id", "left").join(ceilings, "firm_id", "left")
    out = out.select(
        "firm_id", "month", "bonded_forecast",
        (F.coalesce("opening", F.lit(0.0)) - running_sum("bonded_forecast", ["firm_id"])).alias(
            "bonded_backlog"
        ),
        F.coalesce("bonding_ceiling", F.lit(default_ceiling)).alias("ceiling"),
    )
    return out.withColumn("capacity", F.col("ceiling") - F.col("bonded_backlog"))


def bonded_forecast_summary(capacity: DataFrame) -> DataFrame:
    """Per firm: months, total bonded forecast, lowest capacity and when, and any overrun."""
    return capacity.groupBy("firm_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("bonded_forecast").alias("bonded_revenue"),
        F.min("capacity").alias("min_capacity"),
        F.min_by(
            "month", F.struct(F.col("capacity").isNull(), F.col("capacity"), F.col("month"))
        ).alias("min_capacity_month"),
        F.coalesce(F.bool_or(F.col("capacity") < 0), F.lit(False)).alias("over_limit"),
    ).withColumn(
        "min_capacity_month", F.when(F.col("min_capacity").isNotNull(), F.col("min_capacity_month"))
    )


# ---------------------------------------------------------------- staffing


def role_ratios(ratios: DataFrame) -> DataFrame:
    """Complete (segment_code, role) grid of people per job; absent pairs carry a null ratio.

    The grid is the fixed list of segment codes times the roles present, so its size
    does not grow with the data.
    """
    coded = ratios.select(
        segment_code("segment").alias("segment_code"), "role", "ratio"
    ).groupBy("segment_code", "role").agg(F.max("ratio").alias("ratio"))
    roles = ratios.select("role").distinct()
    grid = roles.select(
        F.explode(F.array(*[F.lit(x) for x in ALL_SEGMENT_CODES])).alias("segment_code"), "role"
    )
    return grid.join(coded, ["segment_code", "role"], "left")


def staffing_demand(schedule: DataFrame, anchor: DataFrame, ratios: DataFrame) -> DataFrame:
    """Staff per firm, month after the anchor, segment and role: active jobs x people per job.

    ``schedule`` has one row per job and month, or their number as ``active_jobs``.
    """
    jobs = F.col("active_jobs") if "active_jobs" in schedule.columns else is_active().cast("long")
    active = (
        schedule.filter(F.col("segment_code").isNotNull() & (jobs > 0))
        .groupBy("firm_id", "month", "segment_code")
        .agg(F.sum(jobs).alias("active_jobs"))
        .join(anchor, "firm_id")
        .filter(F.col("month") > F.col("anchor"))
    )
    return active.join(F.broadcast(role_ratios(ratios)), "segment_code").select(
        "firm_id", "month", "segment_code", "role", "active_jobs", "ratio",
        (F.col("active_jobs") * F.col("ratio")).alias("head_count"),
    )


# ---------------------------------------------------------------- segment backlog


def segment_backlog(
    current: DataFrame,
    patched: DataFrame,
    schedule: DataFrame,
    segment_split: DataFrame,
    probable: DataFrame,
    forecast: DataFrame,
) -> DataFrame:
    """Backlog per segment: six months split by scheduled-backlog share, then rolled forward.

    Forward: segment_backlog = previous - segment forecast + probable work, per code
    present at the anchor, nulls propagating, no floor.
    """
    actual = actual_backlog(current, patched)
    sched = (
        schedule.filter(F.col("segment_code").isNotNull())
        .groupBy("firm_id", "month", "segment_code")
        .agg(F.sum("backlog").alias("seg_backlog"))
    )
    share = share_of_total("seg_backlog", ["firm_id", "month"])
    hist = actual.join(sched, ["firm_id", "month"]).select(
        "firm_id", "month", "segment_code", "anchor_month", "backlog", share.alias("share")
    ).withColumn("segment_backlog", F.col("backlog") * F.col("share"))
    start = hist.filter(F.col("month") == F.col("anchor_month")).select(
        "firm_id", "segment_code", F.col("segment_backlog").alias("opening")
    )
    months = forecast.select("firm_id", "month")
    split = segment_split.select(
        "firm_id", "month", "segment_code", "segment_forecast", F.lit(True).alias("has_split")
    )
    prob = probable.filter(F.col("segment_code").isNotNull()).select(
        "firm_id", "month", "segment_code", "probable"
    )
    fut = (
        start.join(months, "firm_id")
        .join(split, ["firm_id", "month", "segment_code"], "left")
        .join(prob, ["firm_id", "month", "segment_code"], "left")
        .withColumn("probable", F.coalesce("probable", F.lit(0.0)))
        .withColumn(
            "segment_forecast",
            F.when(F.col("has_split").isNull(), F.lit(0.0)).otherwise(F.col("segment_forecast")),
        )
    )
    keys = ["firm_id", "segment_code"]
    fut = fut.select(
        "firm_id", "month", "segment_code", F.lit("forecast").alias("kind"),
        F.lit(None).cast("double").alias("share"), "segment_forecast", "probable",
        roll_forward("opening", "probable", "segment_forecast", keys).alias("segment_backlog"),
    )
    act = hist.select(
        "firm_id", "month", "segment_code", F.lit("actual").alias("kind"), "share",
        F.lit(None).cast("double").alias("segment_forecast"),
        F.lit(None).cast("double").alias("probable"), "segment_backlog",
    )
    return act.unionByName(fut)


# ---------------------------------------------------------------- jobs


def seasonal_revenue_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_revenue_forecast(read_current_ledger(spark, root))


def revenue_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_timeline(read_current_ledger(spark, root))


def patch_live_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return patch_live_backlog(read_current_ledger(spark, root), read_table(spark, root, "live_backlog"))


def probable_new_work_job(spark: SparkSession, root: str) -> DataFrame:
    return probable_new_work(read_schedule(spark, root))


def shared_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger materialized once in the checkpoint folder, for jobs that read it
    several times: its dedupe is a full shuffle of the feed, done once instead of per use."""
    return cut_lineage(read_current_ledger(spark, root))


def backlog_projection_job(spark: SparkSession, root: str) -> DataFrame:
    current = shared_ledger(spark, root)
    patched = patch_live_backlog(current, read_table(spark, root, "live_backlog"))
    return backlog_projection(
        current, patched, seasonal_revenue_forecast(current), probable_new_work(read_schedule(spark, root))
    )


def segment_revenue_split_job(spark: SparkSession, root: str) -> DataFrame:
    current = read_current_ledger(spark, root)
    return segment_revenue_split(seasonal_revenue_forecast(current), read_schedule(spark, root))


def bonded_revenue_split_job(spark: SparkSession, root: str) -> DataFrame:
    current = read_current_ledger(spark, root)
    return bonded_revenue_split(seasonal_revenue_forecast(current), read_schedule(spark, root))


def read_bonding_capacity(spark: SparkSession, root: str) -> DataFrame:
    current = read_current_ledger(spark, root)
    schedule = read_schedule(spark, root)
    forecast = seasonal_revenue_forecast(current)
    anchor = forecast.groupBy("firm_id").agg(F.add_months(F.min("month"), -1).alias("anchor"))
    return bonding_capacity(
        bonded_revenue_split(forecast, schedule), schedule, anchor, read_table(spark, root, "firms")
    )


def bonding_capacity_job(spark: SparkSession, root: str) -> DataFrame:
    return read_bonding_capacity(spark, root)


def bonded_forecast_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return bonded_forecast_summary(read_bonding_capacity(spark, root))


def staffing_demand_job(spark: SparkSession, root: str) -> DataFrame:
    current = read_current_ledger(spark, root)
    anchor = recorded_months(current).groupBy("firm_id").agg(F.max("month").alias("anchor"))
    return staffing_demand(read_schedule(spark, root), anchor, read_table(spark, root, "staff_ratios"))


def segment_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    current = shared_ledger(spark, root)
    schedule = read_schedule(spark, root)
    forecast = seasonal_revenue_forecast(current)
    patched = patch_live_backlog(current, read_table(spark, root, "live_backlog"))
    return segment_backlog(
        current, patched, schedule, segment_revenue_split(forecast, schedule),
        probable_new_work(schedule), forecast,
    )
