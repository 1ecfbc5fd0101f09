"""Connected components of a table of links, by alternating star contractions.

Every round points the neighbours of a node to the smallest node among them, first the larger
neighbours, then the smaller ones, until only stars are left. No links or labels reach the driver,
and each round is written to the checkpoint folder, so a lost executor costs no more than its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every node of ``links`` (a, b).

    Links count in both directions; null ends, loops and repeated links are ignored.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = cut_lineage(ordered.distinct())
    state = _state(stars)
    while state[0]:
        stars = cut_lineage(_point_smaller(_point_larger(stars)))
        before, state = state, _state(stars)
        if state == before:
            break
    centres = stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(centres)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _point_larger(links: DataFrame) -> DataFrame:
    """Points every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    """Points a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
