"""Per-series window operators: shifts, trailing and forward windows, balances, fills.

Windows count rows, not calendar months, exactly like the monthly books they
model. Every operator takes the series ``keys``; each window is partitioned by
them, so a series is one bounded sort inside one task and the work spreads over
as many tasks as there are series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.columns import c


def ordered(keys: Sequence[str], order: str | Column = "month") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def _complete(col: Column, frame: Window, n: int) -> Column:
    """``col`` aggregated over ``frame`` only when the frame holds ``n`` non-null values."""
    return F.count(col).over(frame) == n


def trailing(col: str | Column, n: int, keys: Sequence[str], agg: str = "sum", order: str = "month") -> Column:
    """Sum or mean of the ``n`` rows before this one; null unless all ``n`` exist and are non-null."""
    x = c(col)
    frame = ordered(keys, order).rowsBetween(-n, -1)
    fn = F.sum if agg == "sum" else F.avg
    return F.when(_complete(x, frame, n), fn(x).over(frame))


def moving_average(col: str | Column, n: int, keys: Sequence[str], order: str = "month") -> Column:
    """Mean of this row and the ``n - 1`` before it; null unless all exist and are non-null."""
    x = c(col)
    frame = ordered(keys, order).rowsBetween(1 - n, 0)
    return F.when(_complete(x, frame, n), F.avg(x).over(frame))


def forward_sum(col: str | Column, n: int, keys: Sequence[str], order: str = "month") -> Column:
    """Sum of the next ``n`` rows; null unless all exist and are non-null."""
    x = c(col)
    frame = ordered(keys, order).rowsBetween(1, n)
    return F.when(_complete(x, frame, n), F.sum(x).over(frame))


def running_sum(col: str | Column, keys: Sequence[str], order: str | Column = "month") -> Column:
    """Running sum through this row in which a null makes this and every later value null."""
    x = c(col)
    frame = ordered(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    nulls = F.sum(F.when(x.isNull(), 1).otherwise(0)).over(frame)
    return F.when(nulls == 0, F.sum(x).over(frame))


def roll_forward(
    opening: str | Column,
    inflow: str | Column,
    outflow: str | Column,
    keys: Sequence[str],
    order: str | Column = "month",
) -> Column:
    """Balance = opening + running sum of (inflow - outflow); nulls propagate forward.

    A closed form of the month-by-month recurrence: no loop and no state, one window.
    """
    return c(opening) + running_sum(c(inflow) - c(outflow), keys, order)


def shift(col: str | Column, offset: int, keys: Sequence[str], order: str = "month") -> Column:
    """Value ``offset`` rows earlier (positive) or later (negative)."""
    w = ordered(keys, order)
    return F.lag(c(col), offset).over(w) if offset >= 0 else F.lead(c(col), -offset).over(w)


def fill_gaps(col: str | Column, keys: Sequence[str], order: str = "month") -> Column:
    """Forward fill, then backward fill for the leading gap.

    The backward fill runs ascending over a reversed order instead of a frame that
    ends at ``unboundedFollowing``, which Spark would recompute per row.
    """
    x = c(col)
    fwd = F.last(x, ignorenulls=True).over(ordered(keys, order).rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.last(x, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.coalesce(fwd, bwd)


def interpolate_linear(df: DataFrame, col: str, keys: Sequence[str], order: str = "month") -> DataFrame:
    """Linear interpolation by row position; both ends repeat the nearest known value."""
    pos = "__pos"
    w = ordered(keys, order)
    out = df.withColumn(pos, F.row_number().over(w))
    known_pos = F.when(F.col(col).isNotNull(), F.col(pos))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rev = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = (
        out.withColumn("__pv", F.last(F.col(col), ignorenulls=True).over(upto))
        .withColumn("__pp", F.last(known_pos, ignorenulls=True).over(upto))
        .withColumn("__nv", F.last(F.col(col), ignorenulls=True).over(rev))
        .withColumn("__np", F.last(known_pos, ignorenulls=True).over(rev))
    )
    span = F.col("__np") - F.col("__pp")
    interp = F.col("__pv") + (F.col("__nv") - F.col("__pv")) * (F.col(pos) - F.col("__pp")) / span
    value = (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(F.col("__pv").isNull(), F.col("__nv"))
        .when(F.col("__nv").isNull(), F.col("__pv"))
        .otherwise(interp)
    )
    return out.withColumn(col, value).drop(pos, "__pv", "__pp", "__nv", "__np")


def share_of_total(col: str | Column, keys: Sequence[str]) -> Column:
    """Fraction of the total of ``col`` over ``keys``; null when the total is 0 or null."""
    x = c(col)
    return F.try_divide(x, F.sum(x).over(Window.partitionBy(*keys)))


def take_last(df: DataFrame, n: int, keys: Sequence[str], order: str = "month") -> DataFrame:
    """The last ``n`` rows of each series (a window group limit, not a global sort)."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order).desc()))
    return df.withColumn("__rn", rn).filter(F.col("__rn") <= n).drop("__rn")


def month_steps(df: DataFrame, start: str, n: int, first: int = 1) -> DataFrame:
    """``n`` future months per row: ``step`` = first..first+n-1 and ``month`` = start + step months."""
    return df.withColumn("step", F.explode(F.sequence(F.lit(first), F.lit(first + n - 1)))).withColumn(
        "month", F.add_months(F.col(start), F.col("step"))
    )


def keep_changes(df: DataFrame, col: str, keys: Sequence[str], order: str = "month") -> DataFrame:
    """Rows whose ``col`` differs from the row before in their series (the first row, and rows
    where either side is null, count as changes): a run of repeated values keeps its first row."""
    out = df.withColumn("__prev", F.lag(c(col)).over(ordered(keys, order)))
    prev = F.col("__prev")
    return out.filter(~c(col).eqNullSafe(prev) | prev.isNull() | c(col).isNull()).drop("__prev")


def impute_mean(df: DataFrame, cols: Sequence[str], keys: Sequence[str], train: str | Column | None = None) -> DataFrame:
    """Null values of ``cols`` replaced by their series mean, taken over the rows where
    ``train`` holds (all rows when it is None), so that test rows never inform the fill."""
    w = Window.partitionBy(*keys)
    mask = F.lit(True) if train is None else c(train)
    return df.withColumns({x: F.coalesce(F.col(x), F.avg(F.when(mask, F.col(x))).over(w)) for x in cols})
