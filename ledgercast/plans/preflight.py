"""Checks of every nightly input before the forecasts run.

Each check looks at things (rows, firms, sheets) and names those that fail. What it saw is reduced to
one row for all things that passed and one for each thing that failed, before anything is shuffled
further. These outcomes are written once: the failing ones are the rejects table, and the report
counts both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import clean_number, label_month, month_from_text, months_between_int, parse_published_date
from ledgercast.session import cut_lineage, run_folder
from ledgercast.sources.ledger import anchors, load_current_ledger
from ledgercast.sources.snapshots import snapshot_history, with_closing_month
from ledgercast.sources.tables import read_table
from ledgercast.sources.workbook import distinct_cells, sheet_layout

CHECKS = (
    "ledger_months", "ledger_ties", "ledger_gaps", "schedule_firms", "plan_labels", "plan_current", "plan_sheets",
    "indicator_values",
)


def outcomes(check: str, things: DataFrame, fails: Column, thing: str | Column, firm: str | Column = "firm_id") -> DataFrame:
    """``things`` counted by what fails. What passes is one row without firm and thing.

    A column ``rows`` of ``things`` says how many things a row stands for; without it, it is one.
    """
    size = F.col("rows") if "rows" in things.columns else F.lit(1)
    failed = F.coalesce(fails, F.lit(False))
    named = things.select(
        failed.alias("failed"), F.when(failed, F.col(firm) if isinstance(firm, str) else firm).alias("firm_id"),
        F.when(failed, F.coalesce(F.col(thing) if isinstance(thing, str) else thing, F.lit(""))).alias("thing"), size.alias("rows"),
    )
    return named.groupBy("failed", "firm_id", "thing").agg(F.sum("rows").alias("rows")).select(
        F.lit(check).alias("check"), "firm_id", "thing", "rows", "failed"
    )


def ledger_outcomes(raw: DataFrame) -> list[DataFrame]:
    """Rows without a month, months with tied revisions, and firms with a missing month before their anchor."""
    load = load_current_ledger(raw)
    current = cut_lineage(load.current.select("firm_id", "month", "revenue"))
    tied = load.quarantine.where("reason = 'tied revisions'").select("firm_id", month_from_text("month").alias("month")).distinct()
    months = current.select("firm_id", "month", F.lit(False).alias("tied")).union(tied.select("*", F.lit(True)))
    span = anchors(current).join(current, "firm_id").where("month <= anchor").groupBy("firm_id", "anchor").agg(
        F.min("month").alias("first"), F.count("*").alias("known")
    )
    missing = months_between_int("anchor", "first") + 1 - F.col("known")
    return [
        outcomes("ledger_months", raw, month_from_text("month").isNull(), "month"),
        outcomes("ledger_ties", months, F.col("tied"), F.date_format("month", "yyyy-MM")),
        outcomes("ledger_gaps", span, missing > 0, F.format_string("%d months missing", missing)),
    ]


def plan_outcomes(snapshots: DataFrame, current: DataFrame) -> list[DataFrame]:
    """Snapshots whose label names another month, and firms without a profit plan for their anchor month."""
    other = ~label_month("label").eqNullSafe(F.col("closing_month"))
    planned = snapshot_history(snapshots).where("kind = 'profit'").select(
        "firm_id", F.col("closing_month").alias("anchor"), F.lit(True).alias("planned")
    )
    firms = anchors(current).join(planned, ["firm_id", "anchor"], "left")
    return [
        outcomes("plan_labels", with_closing_month(snapshots), other, "label"),
        outcomes("plan_current", firms, F.col("planned").isNull(), F.date_format("anchor", "yyyy-MM")),
    ]


def preflight_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcomes of all checks, one after the other."""
    ledger = read_table(spark, root, "firm_ledger")
    known = read_table(spark, root, "firms").select("firm_id", F.lit(True).alias("known")).distinct()
    scheduled = read_table(spark, root, "contract_schedule").groupBy("firm_id").agg(F.count("*").alias("rows")).join(known, "firm_id", "left")
    cells = distinct_cells(read_table(spark, root, "workbook_cells"))
    sheets = cells.select("firm_id", "sheet").distinct().join(sheet_layout(cells).quarantine, ["firm_id", "sheet"], "left")
    unreadable = parse_published_date("observed").isNull() | clean_number("value").isNull()
    return reduce(DataFrame.unionByName, [
        *ledger_outcomes(ledger),
        outcomes("schedule_firms", scheduled, F.col("known").isNull(), F.col("firm_id").cast("string")),
        *plan_outcomes(read_table(spark, root, "plan_snapshots"), load_current_ledger(ledger).current),
        outcomes("plan_sheets", sheets, F.col("reason").isNotNull(), "sheet"),
        outcomes(
            "indicator_values", read_table(spark, root, "indicator_obs"), unreadable,
            F.concat_ws(" ", "indicator", "observed", "value"), F.lit(None).cast("long"),
        ),
    ])


def preflight_report(found: DataFrame) -> DataFrame:
    """One row per check, also for checks that had nothing to look at."""
    counted = found.groupBy("check").agg(
        F.sum("rows").alias("examined"), F.sum(F.when(F.col("failed"), F.col("rows"))).alias("failures")
    )
    checks = found.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, CHECKS))).alias("check"))
    filled = checks.join(counted, "check", "left").na.fill(0, ["examined", "failures"])
    return filled.withColumn("passed", F.col("failures") == 0)


def nightly_preflight_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs all checks, writes what fails into ``failed=true`` of a new folder, and returns the report."""
    folder = run_folder(spark, "nightly_preflight")
    preflight_outcomes(spark, root).write.partitionBy("failed").parquet(folder)
    schema = "check string, firm_id long, thing string, rows long, failed boolean"
    return preflight_report(spark.read.schema(schema).parquet(folder))
