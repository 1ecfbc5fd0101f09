"""Nightly runs: every revenue or gross profit report from the landed tables, published.

A run materializes the shared inputs once (current ledger, coded schedule,
seasonal forecast), builds every report from them, and publishes each report to
its own folder. Publishing never deletes: each run writes a new ``run=<id>``
partition of every report, and readers take the newest run, so a new run
replaces the previous one for every reader while older runs stay until an
operator prunes them.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.plans import boosted, ledger_reports, plan_reports, profit, revenue, revenue_long, revenue_models
from ledgercast.plans.features import ledger_revenue_features, revenue_model_rows
from ledgercast.session import checkpoint_root, cut_lineage
from ledgercast.sources.ledger import read_current_ledger, recorded_months
from ledgercast.sources.plan_archive import read_complete_history
from ledgercast.sources.schedule import planning_totals, probable_new_work, read_schedule
from ledgercast.sources.snapshots import read_history
from ledgercast.sources.tables import read_table
from ledgercast.sources.workbook import implied_revenue, latest_margin, plan_lines, planned_profit


def new_run_id() -> str:
    """Sortable run id: UTC time, then a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def publish(
    reports: dict[str, DataFrame], out: str, run_id: str | None = None, parallel: int = 4
) -> DataFrame:
    """Write each report to ``out/<name>/run=<run_id>`` and return (report, run, path, rows).

    Reports are independent Spark jobs, so up to ``parallel`` of them are submitted at
    once from driver threads; the scheduler then interleaves their tasks instead of
    leaving executors idle between small jobs.
    """
    run_id = run_id or new_run_id()
    spark = next(iter(reports.values())).sparkSession

    def write(item: tuple[str, DataFrame]) -> DataFrame:
        name, df = item
        path = f"{out.rstrip('/')}/{name}/run={run_id}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(run_id).alias("run"), F.lit(path).alias("path"), "rows"
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(write, reports.items()))
    out_df = rows[0]
    for r in rows[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def read_published(spark: SparkSession, out: str, name: str, run_id: str | None = None) -> DataFrame:
    """The given run of a report, or the newest one that has rows.

    All runs are searched for the newest one, so pass ``run_id`` where it is known.
    """
    if run_id:
        return spark.read.parquet(f"{out.rstrip('/')}/{name}/run={run_id}")
    df = spark.read.parquet(f"{out.rstrip('/')}/{name}")
    newest = df.agg(F.max("run").alias("run"))
    return df.join(newest, "run", "left_semi").drop("run")


def books(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The current ledger and the complete plan history, each materialized once for all reports of a run."""
    return cut_lineage(read_current_ledger(spark, root)), cut_lineage(read_complete_history(spark, root))


def revenue_reports(spark: SparkSession, root: str, current: DataFrame, plans: DataFrame) -> dict[str, DataFrame]:
    """All revenue, backlog, staffing, bonding and long-range reports, sharing their inputs."""
    # the schedule is the largest input: it is read once for its totals and once for first rows
    landed = read_schedule(spark, root)
    schedule = cut_lineage(planning_totals(landed))
    live = read_table(spark, root, "live_backlog")
    forecast = cut_lineage(revenue.seasonal_revenue_forecast(current))
    patched = revenue.patch_live_backlog(current, live)
    probable = cut_lineage(probable_new_work(landed))
    anchor = recorded_months(current).groupBy("firm_id").agg(F.max("month").alias("anchor"))
    split = revenue.segment_revenue_split(forecast, schedule)
    bonded = revenue.bonded_revenue_split(forecast, schedule)
    capacity = revenue.bonding_capacity(bonded, schedule, anchor, read_table(spark, root, "firms"))
    feats = cut_lineage(ledger_revenue_features(current, live))
    rows = revenue_model_rows(feats)
    plan_feats = revenue_long.read_revenue_plan_features(spark, root, feats, plans)
    return {
        "revenue_timeline": revenue.revenue_timeline(current, forecast),
        "backlog_projection": revenue.backlog_projection(current, patched, forecast, probable),
        "segment_revenue_split": split,
        "bonded_revenue_split": bonded,
        "bonding_capacity": capacity,
        "bonded_forecast_summary": revenue.bonded_forecast_summary(capacity),
        "staffing_demand": revenue.staffing_demand(schedule, anchor, read_table(spark, root, "staff_ratios")),
        "segment_backlog": revenue.segment_backlog(current, patched, schedule, split, probable, forecast),
        "revenue_walk_forward": revenue_models.ridge_walk_forward(rows),
        "revenue_backtest": boosted.revenue_backtest(rows),
        "revenue_projection": boosted.revenue_projection(rows, feats, probable),
        "revenue_12m_backtest": revenue_long.long_range_backtest(plan_feats, 12, drop_last=12, embargo=True),
        "revenue_15m_backtest": revenue_long.long_range_backtest(plan_feats, 15, embargo=True),
        "revenue_12m_projection": revenue_long.long_range_projection(plan_feats, 12),
        "revenue_15m_projection": revenue_long.long_range_projection(plan_feats, 15),
        "implied_revenue": implied_revenue(
            plan_lines(read_table(spark, root, "workbook_cells"))[0], latest_margin(current)
        ),
    }


def profit_reports(spark: SparkSession, root: str, current: DataFrame, plans: DataFrame) -> dict[str, DataFrame]:
    """Gross profit backtests, projections, long-range and seasonal reports."""
    feats = profit.read_profit_features(spark, root, current)
    long_feats = profit.read_profit_features(spark, root, current, plans)
    cells = read_table(spark, root, "workbook_cells")
    report = ledger_reports.seasonal_profit_report(current)
    return {
        "planned_profit": planned_profit(cells),
        "plan_lines": plan_lines(cells)[0],
        "profit_backtest": profit.profit_backtest(feats),
        "profit_projection": profit.profit_projection(feats),
        "profit_long_range_backtest": profit.long_range_backtest(long_feats, embargo=True),
        "profit_long_range_projection": profit.long_range_projection(long_feats),
        "seasonal_profit_report": report,
        "clamped_profit_forecast": plan_reports.clamp_forecast_to_plan(report, read_history(spark, root)),
    }


def revenue_nightly_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(revenue_reports(spark, root, *books(spark, root)), f"{checkpoint_root(spark)}/published/revenue")


def profit_nightly_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(profit_reports(spark, root, *books(spark, root)), f"{checkpoint_root(spark)}/published/profit")


def publish_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Every named report of both nightly runs, published under one run id."""
    run_id, shared = new_run_id(), books(spark, root)
    reports = {**revenue_reports(spark, root, *shared), **profit_reports(spark, root, *shared)}
    return publish(reports, f"{checkpoint_root(spark)}/published/all", run_id)
