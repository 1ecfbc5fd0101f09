"""Totals of independent wins, each of which comes in whole or not at all: percentiles, and chances to exceed a limit.

A percentile is right if the total stays at or below it with at least that chance, and below it with at
most that chance, give or take a small allowed error. The error of every method here is bounded, and
the bound is checked for the very figures that are returned:

* Few wins are enumerated. Equal totals are merged, so many wins of equal size count as few.
* Of more wins, those of equal size and the most open ones are enumerated. The others are dealt to a
  grid of totals, each to the two grid points around it so that its mean stays the same. Hoeffding's
  inequality then bounds how far all roundings together can move the total.
* Very many wins add up to a normal distribution. The Berry-Esseen bound, from three sums that Spark
  aggregates, tells where that is close enough. Such series are never gathered.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import erfc

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.session import cut_lineage

#: Allowed error of a chance.
ERROR = 0.02
#: Cumulative chances and the standard normal quantiles that belong to them.
PERCENTILES = {"p10": (0.1, -1.2815515655446004), "p50": (0.5, 0.0), "p90": (0.9, 1.2815515655446004)}
#: Constant of the Berry-Esseen inequality for summands that are not alike.
_BERRY_ESSEEN = 0.56
_TOTALS = 1 << 14
#: Chance that roundings move a total by more than is accounted for.
_SLIP = 0.002


def _enumerate(sizes: np.ndarray, chances: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Totals and their chances of the first wins, as many as give at most ``limit`` totals."""
    totals, odds = np.zeros(1), np.ones(1)
    for k, (size, chance) in enumerate(zip(sizes, chances)):
        both, where = np.unique(np.round(np.concatenate([totals, totals + size]), 4), return_inverse=True)
        if len(both) > limit:
            return totals, odds, k
        totals, odds = both, np.bincount(where, np.concatenate([odds * (1 - chance), odds * chance]))
    return totals, odds, len(sizes)


class WinTotal:
    """Bounds on the chances of a total of wins."""

    def __init__(self, sizes: np.ndarray, chances: np.ndarray, limit: int = _TOTALS):
        likely = chances > 0.5
        self.start = float(sizes[likely].sum())
        # count from the likeliest outcome: what is likely to be won may be lost, the rest may be won
        turns, odds = np.where(likely, -sizes, sizes), np.where(likely, 1 - chances, chances)
        turns, odds = turns[odds > 0], odds[odds > 0]
        _, kind, alike = np.unique(turns, return_inverse=True, return_counts=True)
        order = np.lexsort((turns, -odds, -alike[kind]))
        self.totals, self.odds, done = _enumerate(turns[order], odds[order], limit)
        turns, odds = turns[order][done:], odds[order][done:]
        self.none = float(np.prod(1 - odds))  # chance that the rest turns out as expected
        self.slip = self.reach = 0.0
        self.low, self.step, self.below = 0.0, 1.0, np.zeros(1)
        if len(turns):
            self._deal(turns, odds)

    def _deal(self, turns: np.ndarray, odds: np.ndarray) -> None:
        """Cumulative chances of the rest on a grid, without the outcome in which nothing turns."""
        roundings = np.sqrt(len(turns) * np.log(2 / _SLIP) / 2)
        spread = np.sqrt((turns**2 * odds * (1 - odds)).sum())
        self.step = max(spread / (100 * roundings), np.abs(turns).sum() / 2**22)
        self.slip, self.reach = _SLIP, roundings * self.step
        cells = np.floor(turns / self.step).astype(np.int64)
        share = turns / self.step - cells
        first = int(np.minimum(cells, 0).sum())
        grid = np.zeros(int(np.maximum(cells + 1, 0).sum()) - first + 1)
        grid[-first] = 1.0
        for cell, upper, chance in zip(cells, share, odds):
            moved = np.roll(grid, cell)
            grid = (1 - chance) * grid + chance * ((1 - upper) * moved + upper * np.roll(moved, 1))
        grid[-first] -= self.none
        self.low, self.below = first * self.step, np.concatenate([[0.0], np.cumsum(grid)])

    def bounds(self, value: float) -> tuple[float, float]:
        """At least the chance of a total up to ``value``, and at most the chance of one below it."""
        left = np.round(value - self.start - self.totals, 4)
        at_least, at_most = (
            self.below[np.clip(np.floor((left + move - self.low) / self.step + 1e-9).astype(np.int64) + 1, 0, len(self.below) - 1)]
            for move in (-self.reach, self.reach)
        )
        return (
            float(self.odds @ (self.none * (left >= 0) + at_least)) - self.slip,
            float(self.odds @ (self.none * (left > 0) + at_most)) + self.slip,
        )

    def percentile(self, chance: float) -> tuple[float, bool]:
        """The smallest total that is certain to reach ``chance``, less half the allowed error, and whether it is right."""
        slack = 0.0 if not self.slip else ERROR / 2
        low = self.start + self.totals[0] + self.low - self.reach - 1
        high = self.start + self.totals[-1] + self.low + len(self.below) * self.step + self.reach + 1
        while round(high - low, 4) > 0.0001:
            middle = round((low + high) / 2, 4)
            if middle in (low, high):
                break
            low, high = (low, middle) if self.bounds(middle)[0] >= chance - slack - 1e-12 else (middle, high)
        reached, below = self.bounds(high)
        return high + 0.0, reached >= chance - ERROR and below <= chance + ERROR


def win_percentiles(sizes: np.ndarray, chances: np.ndarray) -> list[float]:
    """The values of ``PERCENTILES`` for the total; enumerates more wins until all bounds hold."""
    limit = _TOTALS
    while True:
        total = WinTotal(sizes, chances, limit)
        found = [total.percentile(chance) for chance, _ in PERCENTILES.values()]
        if all(right for _, right in found):
            return [value for value, _ in found]
        if limit > 1 << 22:
            raise ArithmeticError("no percentile within the allowed error")
        limit *= 16


def total_percentiles(wins: DataFrame, keys: Sequence[str], size: str, chance: str) -> DataFrame:
    """Per key: number of wins, expected total and the percentiles of the total.

    ``size`` is what a win brings, ``chance`` lies between 0 and 1; neither may be null.
    """
    keys, a, p = list(keys), F.col(size), F.col(chance)
    open_ = p * (1 - p)
    sums = wins.groupBy(*keys).agg(
        F.count("*").alias("wins"), F.sum(a * p).alias("expected"), F.sum(a * a * open_).alias("variance"),
        F.sum(F.abs(a * a * a) * open_ * (p * p + (1 - p) * (1 - p))).alias("third"),
    ).withColumn("normal", F.coalesce(
        F.try_divide(_BERRY_ESSEEN * F.col("third"), F.pow("variance", F.lit(1.5))) <= 0.9 * ERROR, F.lit(False)
    ))

    def score(group: pd.DataFrame) -> pd.DataFrame:
        values = win_percentiles(group[size].to_numpy(float), group[chance].to_numpy(float))
        return group[keys].head(1).assign(**dict(zip(PERCENTILES, values)))

    kinds = dict(wins.dtypes)
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), *(f"{name} double" for name in PERCENTILES)])
    few = wins.join(sums.where("NOT normal").select(*keys), keys, "left_semi").select(*keys, size, chance)
    listed = few.groupBy(*keys).applyInPandas(score, schema)
    deviation = F.sqrt("variance")
    return sums.join(listed, keys, "left").select(
        *keys, "wins", "expected",
        *[F.when(F.col("normal"), F.col("expected") + z * deviation).otherwise(F.col(name)).alias(name)
          for name, (_, z) in PERCENTILES.items()],
    )


def chances_over_limits(
    sizes: np.ndarray, chances: np.ndarray, since: np.ndarray, limits: np.ndarray, at: np.ndarray, reach: float
) -> np.ndarray:
    """Chance that the wins which count by time ``at[k]`` add up to more than ``limits[k]``, per k.

    Win i counts from time ``since[i]`` on; ``at`` is in ascending order. Totals are dealt to a grid so fine that
    all roundings together move a total by more than ``reach`` with a chance of at most ``_SLIP``. Totals beyond
    the highest limit are not followed, since wins only add to them.
    """
    order = np.argsort(since, kind="stable")
    sizes, chances, since = sizes[order], chances[order], since[order]
    # a win that lowers the total is a sure loss together with a chance to be spared it
    sure = np.concatenate([[0.0], np.cumsum(np.minimum(sizes, 0))])
    odds, turns = np.where(sizes < 0, 1 - chances, chances), np.abs(sizes)
    counted = np.searchsorted(since, at, side="right")
    room, most = limits - sure[counted], np.concatenate([[0.0], np.cumsum(turns)])[counted]
    out = np.where(room < 0, 1.0, 0.0)
    open_ = (room >= 0) & (room < most)
    if not open_.any():
        return out
    step = reach / np.sqrt(max(1, len(turns)) * np.log(2 / _SLIP) / 2)
    grid = np.zeros(int(room[open_].max() / step) + 1)
    grid[0] = 1.0
    done = 0
    for k in np.flatnonzero(open_):
        for turn, chance in zip(turns[done:counted[k]], odds[done:counted[k]]):
            cell = min(int(turn / step), len(grid))
            upper = turn / step - int(turn / step)
            moved = np.zeros(len(grid) + 1)
            moved[cell:-1] = grid[:len(grid) - cell]
            grid = (1 - chance) * grid + chance * ((1 - upper) * moved[:-1] + upper * np.concatenate([[0.0], moved[:-2]]))
        done = counted[k]
        out[k] = 1 - grid[:int(room[k] / step) + 1].sum()
    return np.clip(out, 0.0, 1.0)


def limit_risks(limits: DataFrame, wins: DataFrame, key: str, time: str, size: str, chance: str) -> DataFrame:
    """``limits`` with the number of wins so far, the expected total and ``risk``, the chance to exceed the limit.

    ``limits`` has ``key``, ``time``, ``limit`` and ``reach``, by which a total may be misjudged. A win counts from
    its ``time`` on. Where the sums that Spark aggregates show that the total is close enough to a normal
    distribution they are all that is needed; only the wins of other keys are gathered, one key in a task.
    """
    a, p = F.col(size), F.col(chance)
    open_ = p * (1 - p)
    sums = wins.groupBy(key, time).agg(
        F.count("*").alias("wins"), F.sum(a * p).alias("expected"), F.sum(a * a * open_).alias("variance"),
        F.sum(F.abs(a * a * a) * open_ * (p * p + (1 - p) * (1 - p))).alias("third"),
    )
    so_far = Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    names = ["wins", "expected", "variance", "third"]
    both = limits.withColumn("asked", F.lit(True)).join(sums, [key, time], "full")
    totals = both.withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in names}).where("asked").drop("asked")
    close = F.try_divide(_BERRY_ESSEEN * F.col("third"), F.pow("variance", F.lit(1.5))) <= 0.45 * ERROR
    totals = cut_lineage(totals.withColumn("normal", F.coalesce(close, F.lit(False))))

    def score(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        asked = asked[asked["limit"].notna()].sort_values(time)
        normal = asked["normal"].to_numpy(bool)
        risk = np.zeros(len(asked))
        far = (asked["limit"] - asked["expected"])[normal] / np.sqrt(2 * asked["variance"][normal])
        risk[normal] = [erfc(x) / 2 for x in far]
        if not normal.all():
            rest = asked[~normal]
            moments = [pd.to_datetime(rows[time]).to_numpy() for rows in (found, rest)]
            risk[~normal] = chances_over_limits(
                found[size].to_numpy(float), found[chance].to_numpy(float), moments[0],
                rest["limit"].to_numpy(float), moments[1], float(rest["reach"].iloc[0]),
            )
        return asked[[key, time]].assign(risk=risk)

    few = wins.join(totals.where("NOT normal").select(key).distinct(), key, "left_semi").select(key, time, size, chance)
    kinds = dict(totals.dtypes)
    risks = totals.groupBy(key).cogroup(few.groupBy(key)).applyInPandas(
        score, f"{key} {kinds[key]}, {time} {kinds[time]}, risk double"
    )
    return totals.drop("variance", "third", "normal", "reach").join(risks, [key, time], "left")
