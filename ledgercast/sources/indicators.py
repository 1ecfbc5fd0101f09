"""Economic indicators: published observations to one value per indicator and month.

Indicators arrive at mixed frequencies (GDP quarterly, the prime rate on each
change, CPI monthly) with dates and numbers as published text. They become a
dense monthly table: the last value known by each month's end, carried forward
through months without a publication and back over the months before the first.
The table is small and fixed in size (indicators x months), so joins to it are
broadcast by Spark's size-based planner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.functions.columns import clean_number, label_month, month_from_text, parse_published_date
from ledgercast.sources.tables import read_table

INDICATORS = ("GDP", "PRIME", "CPI")
FIRST_MONTH = "2004-01-01"
LAST_MONTH = "2026-12-01"
GRID_MONTHS = ["jan", "feb", "mar", "apr", "may", "june", "july", "aug", "sep", "oct", "nov", "dec"]


def parse_observations(obs: DataFrame) -> DataFrame:
    """(indicator, date, value) from published text; unparsable dates or numbers are dropped."""
    return (
        obs.select(
            "indicator",
            parse_published_date("observed").alias("date"),
            clean_number("value").alias("value"),
        )
        .filter(F.col("date").isNotNull() & F.col("value").isNotNull())
    )


def monthly_observations(parsed: DataFrame) -> DataFrame:
    """Per indicator and month with publications: the value of the latest date; ties take the larger."""
    return (
        parsed.groupBy("indicator", F.trunc("date", "month").alias("month"))
        .agg(F.max(F.struct("date", "value")).alias("last"))
        .select("indicator", "month", F.col("last.value").alias("value"))
    )


def month_grid(indicators: Sequence[str], first: str, last: str) -> DataFrame:
    spark = SparkSession.getActiveSession()
    names = spark.range(1).select(F.explode(F.array(*[F.lit(i) for i in indicators])).alias("indicator"))
    return names.select(
        "indicator",
        F.explode(
            F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )


def monthly_indicators(
    obs: DataFrame,
    indicators: Sequence[str] = INDICATORS,
    first: str = FIRST_MONTH,
    last: str = LAST_MONTH,
) -> DataFrame:
    """Every month from ``first`` to ``last`` for each indicator, gaps filled.

    ``observed`` tells whether the month had its own publication.
    """
    monthly = monthly_observations(parse_observations(obs))
    grid = month_grid(indicators, first, last)
    j = grid.join(monthly, ["indicator", "month"], "left")
    upto = Window.partitionBy("indicator").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("indicator").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_value = F.first("value", ignorenulls=True).over(whole)
    return j.select(
        "indicator", "month",
        F.coalesce(F.last("value", ignorenulls=True).over(upto), first_value).alias("value"),
        F.col("value").isNotNull().alias("observed"),
    )


def cpi_from_grid(grid: DataFrame) -> DataFrame:
    """Price-index year grid to one value per month, with the change on the previous month.

    Blank, ``-`` and other non-numeric cells give no row; the yearly columns are ignored.
    """
    cells = grid.select(
        "year",
        F.explode(
            F.array(*[F.struct(F.lit(i + 1).alias("m"), F.col(c).alias("text")) for i, c in enumerate(GRID_MONTHS)])
        ).alias("cell"),
    )
    text = F.trim(F.col("cell.text"))
    values = cells.select(
        F.make_date(F.col("year").cast("int"), F.col("cell.m"), F.lit(1)).alias("month"),
        F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.cast("double")).alias("cpi"),
    ).filter(F.col("cpi").isNotNull())
    prev = values.select(F.add_months("month", 1).alias("month"), F.col("cpi").alias("prev_cpi"))
    return values.join(prev, "month", "left").select(
        "month", "cpi",
        (F.lit(100.0) * (F.col("cpi") / F.col("prev_cpi") - F.lit(1.0))).alias("change_pct"),
    )


def extend_trend(series: DataFrame, points: int = 12) -> DataFrame:
    """Extend each indicator's monthly series through the January after its last month.

    The extension is the least-squares line through the last ``points`` months
    (month index against value); existing months are kept as ``observed``.
    """
    idx = F.col("month_index")
    s = series.select("indicator", "month", "value").withColumn(
        "month_index", F.year("month") * 12 + F.month("month")
    )
    recent = s.withColumn(
        "rn", F.row_number().over(Window.partitionBy("indicator").orderBy(F.col("month").desc()))
    ).filter(F.col("rn") <= points)
    fit = recent.groupBy("indicator").agg(
        F.regr_slope("value", "month_index").alias("slope"),
        F.regr_intercept("value", "month_index").alias("intercept"),
        F.max("month").alias("last_month"),
        F.max_by("value", "month").alias("last_value"),
    )
    horizon = F.months_between(
        F.make_date(F.year("last_month") + 1, F.lit(1), F.lit(1)), F.col("last_month")
    ).cast("int")
    future = fit.withColumn("step", F.explode(F.sequence(F.lit(1), horizon))).select(
        "indicator",
        F.add_months("last_month", F.col("step")).alias("month"),
        "slope", "intercept", "last_value",
    ).withColumn("month_index", F.year("month") * 12 + F.month("month"))
    ext = future.select(
        "indicator", "month",
        F.coalesce(F.col("intercept") + F.col("slope") * idx, F.col("last_value")).alias("value"),
        F.lit("extended").alias("kind"),
    )
    return s.select("indicator", "month", "value", F.lit("observed").alias("kind")).unionByName(ext)


def every_month(monthly: DataFrame) -> DataFrame:
    """One row per indicator and month from its first to its last publication; a month without one keeps the last value."""
    following = F.lead("month").over(Window.partitionBy("indicator").orderBy("month"))
    until = F.coalesce(F.add_months("following", -1), F.col("month"))
    return monthly.withColumn("following", following).select(
        "indicator", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"), "value"
    )


def observed_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly indicator values up to the last publication: GDP and prime rate as published, CPI from the year grid."""
    obs = monthly_observations(parse_observations(read_table(spark, root, "indicator_obs")))
    cpi = cpi_from_grid(read_table(spark, root, "price_index_grid")).select(
        F.lit("CPI").alias("indicator"), "month", F.col("cpi").alias("value")
    )
    return every_month(obs.filter(F.col("indicator") != "CPI").unionByName(cpi))


def monthly_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_indicators(read_table(spark, root, "indicator_obs"))


def cpi_from_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return cpi_from_grid(read_table(spark, root, "price_index_grid"))


def extend_indicator_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return extend_trend(observed_series(spark, root))


def last_month_in_use(spark: SparkSession, root: str) -> str:
    """The latest month of the ledger and of the plans' closing months, ``LAST_MONTH`` at least."""
    months = read_table(spark, root, "firm_ledger").select(month_from_text("month").alias("month")).union(
        read_table(spark, root, "plan_snapshots").select(label_month("label"))
    )
    last = months.agg(F.max("month")).first()[0]
    return max(LAST_MONTH, str(last)) if last else LAST_MONTH


def indicator_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per month with GDP, prime rate and CPI columns (filled), for model features.

    The months reach as far as the ledger and the plans do, so that none of their rows lacks a value.
    """
    m = monthly_indicators(read_table(spark, root, "indicator_obs"), last=last_month_in_use(spark, root))
    return m.groupBy("month").pivot("indicator", list(INDICATORS)).agg(F.first("value")).select(
        "month", F.col("GDP").alias("gdp"), F.col("PRIME").alias("prime_rate"), F.col("CPI").alias("cpi")
    )
