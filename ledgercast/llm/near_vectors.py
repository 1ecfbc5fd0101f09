"""Near-duplicate vectors by counting collisions of one-dimensional projections.

All vectors are projected on many random directions. Only the ends of a sorted projection tell
vectors apart: in the middle a window around a vector holds a large share of all others. So a
vector enters the sorted lists of those directions on which it lies far out (a dozen or two of
thousands). Each list is read in order with a window around every vector; two vectors in one window
collide. A pair is verified by its exact cosine if it shares enough lists. That number is calibrated
by simulation, so that pairs just at the threshold are missed with a chance of at most 1 in 1,000.

The number of directions grows with the square root of the number of vectors, which keeps the work
per vector at about that root. Equal vectors are collapsed before and counted after.

Vectors that are null, zero, or hold null or non-finite components link with nothing, nor do vectors
of different length. Rows without an id are returned without links. Repeated rows are equal vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.components import connected_components
from ledgercast.session import cut_lineage, table_path

LEAST_COSINE = 0.95
LISTS_A_VECTOR = 20
MISSED = 0.001
#: Rows of a list that are compared with as many others at once, and pairs that are passed on at once.
BLOCK_ROWS = 256
PAIRS_AT_ONCE = 50_000
_SEED = 7


class Projections:
    """Random directions, how far out a vector must lie to be listed, and the calibrated count."""

    def __init__(self, size: int, vectors: int, least_cosine: float = LEAST_COSINE):
        self.count = int(np.clip(32 * np.sqrt(vectors), 256, 65_536))
        draw = np.random.default_rng(_SEED)
        self.directions = draw.standard_normal((size, self.count), dtype=np.float32)
        self.directions /= np.linalg.norm(self.directions, axis=0)
        first = _unit(draw.standard_normal((1_000, size)))
        away = draw.standard_normal((1_000, size))
        away = _unit(away - (away * first).sum(axis=1, keepdims=True) * first)
        second = least_cosine * first + np.sqrt(1 - least_cosine**2) * away
        a, b = first.astype(np.float32) @ self.directions, second.astype(np.float32) @ self.directions
        self.least = float(np.quantile(np.abs(a), 1 - min(0.5, LISTS_A_VECTOR / self.count)))
        # two vectors this similar differ by more than the window on no direction at all
        self.window = float(np.sqrt(2 - 2 * least_cosine)) + 1e-6
        shared = ((np.minimum(a, b) >= self.least) | (np.maximum(a, b) <= -self.least)).sum(axis=1)
        self.least_shared = max(1, int(np.quantile(shared, MISSED, method="lower")))

    def lists(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, list and sort value of every entry, by row and list. A direction has a list at each end."""
        values = units.astype(np.float32) @ self.directions
        rows, at = np.nonzero(np.abs(values) >= self.least)
        found = values[rows, at]
        return rows, (2 * at + (found > 0)).astype(np.int32), np.abs(found)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _entries(projections: dict[int, Projections]):
    """Function that turns (id, vector) into entries of the sorted lists."""

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                for k in range(0, len(rows), 1_000):
                    part = rows.iloc[k:k + 1_000]
                    row, lists, values = projections[size].lists(_unit(np.stack(part["vector"].to_numpy())))
                    own = np.split(lists, np.searchsorted(row, np.arange(1, len(part))))
                    packed = np.array([x.tobytes() for x in own], dtype=object)
                    yield pd.DataFrame({
                        "size": size, "list": lists, "value": values,
                        "id": part["id"].to_numpy()[row], "lists": packed[row],
                    })

    return enter


def _members(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The lists that several of ``rows`` are in, and for each row a 1 where it is in such a list."""
    lists, at, count = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    several = count > 1
    row, column = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.cumsum(several) - 1
    members = np.zeros((len(rows), several.sum()), dtype=np.float32)
    members[row[several[at]], column[at[several[at]]]] = 1
    return lists[several], members


def _pairs_in_list(
    this: int, own: list[np.ndarray], value: np.ndarray, done: int, window: float, least: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of list ``this`` that collide there and share enough lists, but none before it.

    ``own`` has each row's lists, ``value`` the ascending sort values. Pairs among the first ``done`` rows are left out.
    """
    for right in range(done - done % BLOCK_ROWS, len(own), BLOCK_ROWS):
        for left in range(0, right + 1, BLOCK_ROWS):
            before, after = slice(left, left + BLOCK_ROWS), slice(right, right + BLOCK_ROWS)
            if value[right] - value[before][-1] > window:
                continue
            lists, members = _members(own[before] + (own[after] if left < right else []))
            # a single list before this one outweighs all others
            weights = np.where(lists < this, -len(lists), 1).astype(np.float32)
            shared = (members[:len(own[before])] * weights) @ members[-len(own[after]):].T
            near = value[after] - value[before][:, None] <= window
            a, b = np.nonzero((shared >= least) & near)
            a, b = a + left, b + right
            new = (a < b) & (b >= done)
            yield a[new], b[new]


def _collisions(projections: dict[int, Projections]):
    """Function that reads sorted lists and yields the pairs that share enough of them.

    A pair that meets in many lists is yielded in the first of them only.
    """
    rules = {size: (p.window, p.least_shared) for size, p in projections.items()}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            old = 0 if carried is None else len(carried)
            rows = batch if carried is None else pd.concat((carried, batch), ignore_index=True)
            if not len(rows):
                continue
            size, lists, value, ids = (rows[c].to_numpy() for c in ("size", "list", "value", "id"))
            own = [np.frombuffer(x, dtype=np.int32) for x in rows["lists"]]
            begins = np.flatnonzero((np.diff(lists, prepend=-1) != 0) | (np.diff(size, prepend=-1) != 0))
            found, waiting = [], 0
            for begin, end in zip(begins, [*begins[1:], len(rows)]):
                done = max(0, old - begin)  # pairs among carried rows are done
                for a, b in _pairs_in_list(lists[begin], own[begin:end], value[begin:end], done, *rules[size[begin]]):
                    found.append((ids[begin + a], ids[begin + b]))
                    waiting += len(a)
                    if waiting >= PAIRS_AT_ONCE:
                        yield _ordered(found)
                        found, waiting = [], 0
            if waiting:
                yield _ordered(found)
            carried = rows[(lists == lists[-1]) & (size == size[-1]) & (value >= value[-1] - rules[size[-1]][0])]

    return read


def _ordered(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Pairs of ids, the smaller one first."""
    a, b = map(np.concatenate, zip(*pairs))
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda total, term: total + term)


def near_vector_links(vectors: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``vectors`` (id, vector; all distinct and usable) that are similar enough."""
    sizes = dict(vectors.groupBy(F.size("vector")).count().collect())
    projections = {size: Projections(size, count) for size, count in sizes.items()}
    entries = vectors.mapInPandas(_entries(projections), "size int, list int, value float, id long, lists binary")
    lists = entries.repartition("size", "list").sortWithinPartitions("size", "list", "value")
    pairs = lists.mapInPandas(_collisions(projections), "a long, b long")
    measured = vectors.withColumn("length", F.sqrt(_dot("vector", "vector")))
    left = measured.select(F.col("id").alias("a"), F.col("vector").alias("va"), F.col("length").alias("la"))
    right = measured.select(F.col("id").alias("b"), F.col("vector").alias("vb"), F.col("length").alias("lb"))
    # one list can hold most of the pairs, so they are dealt out again before their vectors are compared
    paired = pairs.repartition("a").join(left, "a").join(right, "b")
    return paired.where(_dot("va", "vb") / F.col("la") / F.col("lb") >= LEAST_COSINE).select("a", "b")


def link_vectors(vectors: DataFrame, row_id: str, vector: str) -> DataFrame:
    """Per row: id, number of rows it is linked with, and the smallest id that links reach."""
    as_double = F.col(vector).cast("array<double>")
    usable = F.forall(as_double, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(as_double, lambda x: x != 0)
    rows = vectors.select(F.col(row_id).alias("id"), F.when(usable, as_double).alias("vector"))
    ready = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    equal = cut_lineage(ready.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    links = cut_lineage(near_vector_links(equal.select("id", "vector")))

    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = equal.select(F.col("id").alias("b"), "copies")
    others = ends.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    summed = equal.join(others, "id", "left").join(connected_components(links), "id", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return rows.join(summed, "vector", "left").select(
        F.col("id").alias(row_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def find_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal embeddings; the first vector of each group is kept."""
    linked = link_vectors(spark.read.parquet(table_path(root, "embeddings")), "vec_id", "embedding")
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
