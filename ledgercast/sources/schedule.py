"""Contract schedule: typed rows with segment codes, weights and repeat flags.

The schedule is the largest input, and one firm or contract may hold a large
share of it. Nothing here windows over a firm or a contract: the first and
repeat flags come from per-key minima computed with map-side combining
aggregates and joined back, which AQE splits when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import segment_code, weighted_amount
from ledgercast.sources.tables import read_table

TYPED_COLUMNS = [
    "seq", "firm_id", "contract", "month", "segment_code", "bonded", "amount", "probability",
    "scheduled_revenue", "backlog", "weighted_amount", "is_repeat", "is_first",
]


def with_codes(schedule: DataFrame) -> DataFrame:
    """Adds ``segment_code`` and ``weighted_amount`` to schedule rows."""
    return schedule.withColumn("segment_code", segment_code("segment")).withColumn(
        "weighted_amount", weighted_amount("amount", "probability")
    )


def typed_schedule(schedule: DataFrame) -> DataFrame:
    """Every schedule row, typed, with segment code, weighted amount and repeat flags.

    ``is_repeat``: another row of the same contract and month has a smaller ``seq``.
    ``is_first``: the row has the smallest ``seq`` of its contract.
    """
    base = with_codes(schedule)
    per_month = base.groupBy("contract", "month").agg(F.min("seq").alias("month_first_seq"))
    per_contract = per_month.groupBy("contract").agg(
        F.min("month_first_seq").alias("contract_first_seq")
    )
    firsts = per_month.join(per_contract, "contract")
    out = base.join(firsts, ["contract", "month"], "left")
    return out.select(
        "seq", "firm_id", "contract", "month", "segment_code", "bonded", "amount", "probability",
        "scheduled_revenue", "backlog", "weighted_amount",
        (F.col("seq") > F.col("month_first_seq")).alias("is_repeat"),
        (F.col("seq") == F.col("contract_first_seq")).alias("is_first"),
    )


def read_schedule(spark: SparkSession, root: str) -> DataFrame:
    return with_codes(read_table(spark, root, "contract_schedule"))


def write_schedule_table(typed: DataFrame, path: str) -> None:
    """Write the typed schedule, partitioned by month, as a new table at ``path``.

    The rebalance keeps a month's rows together and still splits a large month over several tasks.
    """
    typed.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(path)


def first_rows(schedule: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each contract's first row (smallest ``seq``), over the whole table, with ``columns``
    (all of them when None).

    ``min`` over a struct led by ``seq`` is combined map-side, so a contract with
    very many rows is reduced before the shuffle. Naming only the needed columns
    keeps the rest (such as the long free-text description) out of the scan.
    """
    cols = [c for c in (columns or schedule.columns) if c not in ("seq", "contract")]
    first = schedule.groupBy("contract").agg(
        F.min(F.struct("seq", *cols)).alias("r")
    )
    return first.select("contract", "r.*")


def probable_new_work(schedule: DataFrame) -> DataFrame:
    """Probable new work per firm, month and segment code from each contract's first row.

    First rows whose weighted amount is null contribute nothing, even if later rows
    of the contract carry values. A null code is its own group.
    """
    coded = with_codes(schedule) if "segment_code" not in schedule.columns else schedule
    firsts = first_rows(coded, ["firm_id", "month", "segment_code", "weighted_amount"])
    return (
        firsts.filter(F.col("weighted_amount").isNotNull())
        .groupBy("firm_id", "month", "segment_code")
        .agg(F.sum("weighted_amount").alias("probable"), F.count(F.lit(1)).alias("contracts"))
    )


def is_active(scheduled_revenue: str = "scheduled_revenue") -> Column:
    """Whether a schedule row has revenue planned for its month."""
    return F.coalesce(F.col(scheduled_revenue) != 0, F.lit(False))


def planning_totals(schedule: DataFrame) -> DataFrame:
    """The schedule reduced to one row per firm, month, segment code and bond flag, null groups included.

    The splits, the bonding capacity, the segment backlog and the staffing demand add up the same columns
    of it as of the schedule itself, so a run that makes all of them reads the largest table once.
    """
    return schedule.groupBy("firm_id", "month", "segment_code", "bonded").agg(
        F.sum("scheduled_revenue").alias("scheduled_revenue"), F.sum("backlog").alias("backlog"),
        F.count_if(is_active()).alias("active_jobs"),
    )


def monthly_schedule_totals(schedule: DataFrame) -> DataFrame:
    """Scheduled revenue, backlog and weighted work per firm, month, segment code and bond flag.

    Repeats are included; rows with a null code or bond flag are left out.
    """
    s = with_codes(schedule) if "segment_code" not in schedule.columns else schedule
    return (
        s.filter(F.col("segment_code").isNotNull() & F.col("bonded").isNotNull())
        .groupBy("firm_id", "month", "segment_code", "bonded")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("contract").alias("contracts"),
            F.coalesce(F.sum("scheduled_revenue"), F.lit(0.0)).alias("scheduled_revenue"),
            F.coalesce(F.sum("backlog"), F.lit(0.0)).alias("backlog"),
            F.coalesce(F.sum("weighted_amount"), F.lit(0.0)).alias("weighted"),
        )
    )
