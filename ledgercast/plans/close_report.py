"""The monthly close report: revenue and profit against budget and against the year before.

A month's own figures, its budget and the same month of the year before meet in one window per firm.
One aggregation then gives all periods, as a month counts once for each period that it lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.functions.columns import is_recorded
from ledgercast.sources.ledger import CARRIED, read_current_ledger

#: Each measure and its budget.
MEASURES = {"revenue": "revenue_budget", "profit": "profit_budget"}


def close_report(current: DataFrame) -> DataFrame:
    """Per firm with a closed month: each measure for that month, the year so far and the last twelve months.

    ``current`` is the current ledger with budgets. Placeholder rows are left out, and a month without a row
    is unknown. Comparisons add up only the months in which both sides are known.
    """
    number = F.year("month") * 12 + F.month("month")
    rows = current.where("NOT is_placeholder").withColumn("number", number)
    year_before = Window.partitionBy("firm_id").orderBy("number").rangeBetween(-12, -12)
    known = rows.select(
        "firm_id", "month", "number", *MEASURES, *MEASURES.values(),
        *[F.first(m).over(year_before).alias(f"last_{m}") for m in MEASURES],
        F.max(F.when(is_recorded("revenue"), F.col("month"))).over(Window.partitionBy("firm_id")).alias("anchor_month"),
    ).where("month <= anchor_month")

    ago = F.year("anchor_month") * 12 + F.month("anchor_month") - F.col("number")
    periods = F.array_compact(F.array(
        F.when(ago == 0, "month"), F.when(F.year("month") == F.year("anchor_month"), "year"), F.when(ago < 12, "last12"),
    ))
    figures = F.array(*[
        F.struct(
            F.lit(m).alias("measure"), F.col(m).alias("value"), (F.col(m) - F.col(budget)).alias("over_budget"),
            (F.col(m) - F.col(f"last_{m}")).alias("over_last_year"),
        )
        for m, budget in MEASURES.items()
    ])
    counted = known.select("firm_id", "anchor_month", figures.alias("figures"), F.explode(periods).alias("period"))
    return counted.select("firm_id", "anchor_month", "period", F.inline("figures")).groupBy(
        "firm_id", "measure", "period", "anchor_month"
    ).agg(
        F.sum("value").alias("actual"),
        F.sum("over_budget").alias("against_budget"), F.count("over_budget").alias("budget_months"),
        F.sum("over_last_year").alias("against_last_year"), F.count("over_last_year").alias("last_year_months"),
    )


def close_report_job(spark: SparkSession, root: str) -> DataFrame:
    return close_report(read_current_ledger(spark, root, ["revenue", "profit", *CARRIED]))
