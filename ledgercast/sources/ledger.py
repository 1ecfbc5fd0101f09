"""Current ledger: one row per firm and month from the raw, append-only ledger feed.

The feed is dirty: rows arrive late and out of order, some firm-months are
loaded again with revised figures, some rows are repeated exactly and some
month texts do not parse. The current ledger keeps the newest load of each
firm-month, counts its revisions and sets aside what cannot be resolved.

Scale notes. Exact repeats are removed first with a map-side combining
aggregate, so a group of copies never reaches one reducer whole. The surviving
distinct rows are then hash-partitioned by firm. A firm holds at most one row
per calendar month, so every per-firm window downstream sorts a bounded
partition no matter how many firms there are, and all of them reuse this one
partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.functions.columns import is_placeholder, is_recorded, month_from_text
from ledgercast.sources.tables import read_table

MEASURES = [
    "revenue", "new_work", "backlog", "backlog_margin", "profit", "total_profit",
    "profit_backlog", "new_work_profit", "new_work_profit_avg", "const_12m",
]
CARRIED = ["revenue_budget", "profit_budget"]
RAW_COLUMNS = ["firm_id", "month", *MEASURES, *CARRIED, "loaded_at"]

CURRENT_COLUMNS = ["firm_id", "month", *MEASURES, "loaded_at", "is_placeholder", "revisions"]


@dataclass
class LedgerLoad:
    current: DataFrame
    quarantine: DataFrame


def parse_ledger(raw: DataFrame) -> DataFrame:
    """Raw rows with ``month_start`` parsed from the leading ``YYYY-MM`` of the month text."""
    return raw.withColumn("month_start", month_from_text("month"))


def load_current_ledger(raw: DataFrame, measures: Sequence[str] = MEASURES) -> LedgerLoad:
    """Resolve the raw feed into the current ledger, with ``measures``, and a quarantine table.

    Per firm-month the row with the latest ``loaded_at`` wins; exact repeats count once.
    When different rows share the latest ``loaded_at`` the firm-month is quarantined.
    Rows whose month text does not parse are quarantined too. Null measures never drop a row.
    """
    parsed = parse_ledger(raw.select(*RAW_COLUMNS))
    bad_month = parsed.filter(F.col("month_start").isNull()).select(
        *RAW_COLUMNS, F.lit("unparsable month").alias("reason")
    )
    # Distinct raw rows; partial aggregation drops exact repeats before the shuffle.
    distinct_rows = parsed.filter(F.col("month_start").isNotNull()).dropDuplicates(RAW_COLUMNS)
    by_firm = distinct_rows.repartition("firm_id")

    row = F.struct(*[F.col(x) for x in RAW_COLUMNS])
    at = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    grouped = by_firm.groupBy("firm_id", "month_start").agg(
        F.count(F.lit(1)).alias("revisions"),
        # Newest load with the largest row, and newest load with the smallest row:
        # they differ exactly when several distinct rows share the newest load time.
        F.max(F.struct(at.alias("at"), row.alias("row"))).alias("top"),
        F.min(F.struct((-at).alias("neg_at"), row.alias("row"))).alias("top_low"),
    )
    tied = ~F.col("top.row").eqNullSafe(F.col("top_low.row"))
    current = grouped.filter(~tied).select(
        "firm_id",
        F.col("month_start").alias("month"),
        *[F.col(f"top.row.{m}").alias(m) for m in measures],
        F.col("top.row.loaded_at").cast("timestamp").alias("loaded_at"),
        is_placeholder(F.col("top.row.revenue")).alias("is_placeholder"),
        F.col("revisions").cast("int").alias("revisions"),
    )
    tied_keys = grouped.filter(tied).select("firm_id", "month_start")
    tied_rows = distinct_rows.join(tied_keys, ["firm_id", "month_start"], "left_semi").select(
        *RAW_COLUMNS, F.lit("tied revisions").alias("reason")
    )
    return LedgerLoad(current=current, quarantine=bad_month.unionByName(tied_rows))


def current_ledger(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    return load_current_ledger(raw, measures).current


def read_current_ledger(spark: SparkSession, root: str, measures: Sequence[str] = MEASURES) -> DataFrame:
    return current_ledger(read_table(spark, root, "firm_ledger"), measures)


def write_ledger_table(current: DataFrame, path: str) -> None:
    """Write the current ledger, partitioned by month, as a new table at ``path``.

    The rebalance keeps a month's rows together and still splits a large month over several tasks.
    """
    current.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(path)


def recorded_months(current: DataFrame) -> DataFrame:
    """Current-ledger rows whose revenue is recorded (not null, 0 or 1)."""
    return current.filter(is_recorded("revenue"))


def anchors(current: DataFrame) -> DataFrame:
    """Per firm, ``anchor``: the latest month with recorded revenue."""
    return recorded_months(current).groupBy("firm_id").agg(F.max("month").alias("anchor"))


def by_firm_month(keys: list[str] | None = None) -> Window:
    """Window over a firm's rows in month order."""
    return Window.partitionBy(*(keys or ["firm_id"])).orderBy("month")
