"""Groups of documents that share most of their five-word shingles: an exact grouped prefix join.

Two documents link if their shingle sets have a Jaccard similarity of at least 0.8. All shingles
get one order, frequent ones last. Similar sets then share a shingle among the first fifth of each,
the prefix. Documents with the same prefix and set size are collapsed into one group, and groups
meet at the shingles of their prefixes.

Meeting groups are compared in two passes, because a group of near copies meets at many shingles
and in as many pairs as the square of its size. The first pass compares each group only with the most
typical group at every shingle; that joins most copies. The second pass takes all pairs that are not
yet connected. Both passes drop pairs that set sizes, the places of the common shingle or a few
parity bits of each set rule out, and verify the others on their whole texts. No link between unconnected documents is
lost, and none that could not change a component is computed.

Shingles are compared by 64-bit hashes. A document of one to four words has one shingle, its whole
word sequence. Null texts, and texts without words, have none and link with nothing. Rows without an
id get no component. Rows with the same id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.llm.components import connected_components
from ledgercast.llm.documents import read_documents, sliced, whole_text
from ledgercast.session import cut_lineage

SHINGLE_WORDS = 5
#: Similarity as intersection over union, in hundredths.
LEAST_JACCARD = 80
#: Shingles whose frequency the order knows. The others count as rare, which changes no result.
MAX_FREQUENT = 250_000
MAX_BROADCAST_IDS = 1_000_000
_BLOCK_WORDS = 50_000
_LONG_WORD = 1_000
_LEAST_PARITY_BITS = 128

_CODES = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class _Powers:
    """Powers of the hash base and of its inverse, as many as were asked for so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            factors = np.full(2 * n, _BASE, dtype=np.uint64), np.full(2 * n, _BASE_INVERSE, dtype=np.uint64)
            factors[0][0] = factors[1][0] = 1
            cls.up, cls.down = np.cumprod(factors[0]), np.cumprod(factors[1])
        return cls.up[:n], cls.down[:n]


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    raw = text.encode().lower()
    words = raw.split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    if len(raw) > _LONG_WORD and max(map(len, words)) > _LONG_WORD:
        words = [w if len(w) <= _LONG_WORD else b"\0" + xxhash.xxh3_128_digest(w).hex().encode() for w in words]
    blocks = range(0, max(1, len(words) - SHINGLE_WORDS + 1), _BLOCK_WORDS)
    return np.unique(np.concatenate([_hashes(words[k:k + _BLOCK_WORDS + SHINGLE_WORDS - 1]) for k in blocks]))


def _hashes(words: list[bytes]) -> np.ndarray:
    """Hash of every run of five words, from prefix sums over the bytes of the joined words."""
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    up, down = _Powers.get(len(data))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_CODES[data] * up, dtype=np.uint64)))
    edges = np.concatenate(([0], np.flatnonzero(data == 0x20) + 1))
    size = min(SHINGLE_WORDS, len(words))
    begin, end = edges[:len(words) - size + 1], edges[size:]
    mixed = (sums[end] - sums[begin]) * down[begin]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def frequent_shingles(docs: DataFrame, text: str) -> pd.DataFrame:
    """The shingles that different texts of one batch share, with their summed counts.

    A shingle that is frequent in the whole table is so in many batches, so it is found at any size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = np.concatenate([shingles(t) for t in batch["text"].unique()] or [np.zeros(0, np.int64)])
            every.sort()
            found, again = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
            yield pd.DataFrame({"shingle": found, "n": again + 1})

    counted = docs.select(whole_text(text).alias("text")).mapInPandas(count, "shingle long, n long")
    summed = counted.groupBy("shingle").agg(F.sum("n").alias("n"))
    return summed.orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).toPandas().sort_values("shingle")


def _parity(hashes: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Level of a set, its parity bits there, and those of the level below."""
    level, bits = 1, 4 * _LEAST_PARITY_BITS
    while bits < len(hashes):
        level, bits = level + 1, 4 * bits
    turns = np.bincount(hashes & (bits - 1), minlength=bits) & 1
    folded = turns.reshape(4, -1).sum(axis=0) & 1
    return level, *(np.packbits(x.astype(np.uint8)).view(np.int64) for x in (turns, folded))


SKETCH = "n int, whole binary, start binary, level int, parity array<long>, folded array<long>, prefix array<long>"


def _sketch(text: Column, frequent: pd.DataFrame) -> Column:
    """Set size, digests of the set and of its prefix, parity bits, and the prefix.

    Each shingle turns over one parity bit. There are as many bits as shingles, or up to four times as
    many; ``folded`` has the bits of the level below, to compare with a set of fewer shingles.
    """
    known, counts = frequent["shingle"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)

    def row(text: str) -> tuple:
        hashes = shingles(text)
        n = len(hashes)
        whole = xxhash.xxh3_128_digest(hashes.tobytes())
        level, parity, folded = _parity(hashes)
        if len(known) and n:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hashes = hashes[np.argsort(np.where(known[at] == hashes, counts[at], 0), kind="stable")]
        prefix = hashes[:n - -(-LEAST_JACCARD * n // 100) + 1] if n else hashes
        return n, whole, xxhash.xxh3_128_digest(prefix.tobytes()), level, parity, folded, prefix

    @F.pandas_udf(SKETCH)
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in sliced(batches):
            columns = ["n", "whole", "start", "level", "parity", "folded", "prefix"]
            yield pd.DataFrame([row(text) for text in texts], columns=columns)

    return sketch(text)


def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two texts' shingle sets are similar enough."""
    out, known = [], {}
    for a, b in zip(left, right):
        if a not in known:
            known = {a: shingles(a)}  # pairs come sorted by their left text's document
        x, y = known[a], shingles(b)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(bool(both) and 100 * both >= LEAST_JACCARD * (len(x) + len(y) - both))
    return pd.Series(out, dtype="bool")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    pairs = cut_lineage(pairs)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    if pairs.count() <= MAX_BROADCAST_IDS // 2:
        ids = F.broadcast(ids)
    texts = docs.join(ids, "id", "left_semi")
    left, right = (texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")) for end in "ab")
    both = pairs.join(right, "b").join(left, "a").where(F.pandas_udf(_similar, "boolean")("text_a", "text_b"))
    return cut_lineage(both.select("a", "b").distinct())


def _needed(n_a: str, n_b: str) -> Column:
    """Shingles that two similar sets of these sizes have in common at least."""
    return F.ceil(F.lit(LEAST_JACCARD) * (F.col(n_a) + F.col(n_b)) / (100 + LEAST_JACCARD) - 1e-9)


def _possible(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and parity bits allow them to be similar enough.

    Sets differ in at least as many shingles as their parity bits differ.
    """
    for end in "ab":
        side = sketched.select(*[F.col(c).alias(f"{c}_{end}") for c in ("id", "n", "level", "parity", "folded")])
        pairs = pairs.join(side, F.col(end) == F.col(f"id_{end}"))
    a = F.when(F.col("level_a") > F.col("level_b"), F.col("folded_a")).otherwise(F.col("parity_a"))
    b = F.when(F.col("level_b") > F.col("level_a"), F.col("folded_b")).otherwise(F.col("parity_b"))
    odd = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(odd, F.lit(0), lambda total, bits: total + bits)
    most = F.col("n_a") + F.col("n_b") - 2 * _needed("n_a", "n_b")
    small_enough = F.least("n_a", "n_b") >= _needed("n_a", "n_b")
    return pairs.where(small_enough).where(apart <= most).select("a", "b").distinct()


def _first_pass(meetings: DataFrame) -> DataFrame:
    """Each group beside the most typical group at every shingle.

    A text that others were copied from meets more groups than its copies do, and is closest to all.
    """
    typical = meetings.groupBy("id").agg(F.sum("total").alias("typical"))
    centre = F.max(F.struct("typical", "id")).over(Window.partitionBy("shingle"))
    there = meetings.join(typical, "id").select(centre["id"].alias("a"), F.col("id").alias("b"))
    return there.where("a <> b").distinct()


def _second_pass(meetings: DataFrame, members: DataFrame, components: DataFrame) -> DataFrame:
    """All pairs of members that meet at some shingle, could be similar and are not yet connected."""
    placed = members.join(components, members["unit"] == components["id"], "left").select(
        "group", "unit", F.coalesce("component_id", "unit").alias("component")
    )
    there = meetings.select("shingle", "at", "n", F.col("id").alias("group")).join(placed, "group").drop("group")
    # only shingles where components meet; the largest component there is never joined with itself
    sizes = there.groupBy("shingle", "component").count()
    open_at = sizes.groupBy("shingle").agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("k"))
    there = cut_lineage(there.join(open_at.where("k > 1").drop("k"), "shingle"))
    small = there.where("component <> largest").select(
        "shingle", *[F.col(c).alias(f"{c}_a") for c in ("unit", "component", "n", "at")]
    )
    # at the first shingle that two sets share, both must still have enough shingles to come
    pairs = small.join(there, "shingle").where(
        (F.least(F.col("n_a") - F.col("at_a"), F.col("n") - F.col("at")) >= _needed("n_a", "n"))
        & F.expr("component_a <> component AND (component = largest OR component_a < component)")
    )
    return pairs.select(F.least("unit_a", "unit").alias("a"), F.greatest("unit_a", "unit").alias("b")).distinct()


def similar_documents(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, number of shingles, and the smallest id that links reach."""
    rows = docs.select(F.col(row_id).alias("id"), whole_text(text).alias("text"))
    sketched = rows.select("id", _sketch(F.col("text"), frequent_shingles(docs, text)).alias("s")).select("id", "s.*")
    sketched = cut_lineage(sketched)

    # equal sets make one unit, units with equal prefix and size one group; each is named by its smallest id
    sets = sketched.where("n > 0 AND id IS NOT NULL").select("id", "n", "whole", "start")
    units = sets.groupBy("whole", "n", "start").agg(F.min("id").alias("unit"))
    groups = units.groupBy("n", "start").agg(F.min("unit").alias("group"), F.count("*").alias("units"))
    members = cut_lineage(units.join(groups, ["n", "start"]).select("whole", "group", "unit", "n", "units"))
    equal = sets.join(members, "whole").where("id <> unit").select(F.col("unit").alias("a"), F.col("id").alias("b"))

    leaders = members.where("group = unit").select(F.col("group").alias("id"), "units")
    postings = sketched.join(leaders, "id").select(F.posexplode("prefix").alias("at", "shingle"), "id", "n", "units")
    total = F.sum("units").over(Window.partitionBy("shingle"))
    meetings = cut_lineage(postings.withColumn("total", total).where("total > 1").drop("units"))

    sizes = sketched.drop("prefix")
    within = members.where("group <> unit").select(F.col("group").alias("a"), F.col("unit").alias("b"))
    links = _verified(_possible(_first_pass(meetings).union(within), sizes), rows)
    unconnected = _second_pass(meetings, members, connected_components(links))
    more = _verified(_possible(unconnected, sizes), rows)
    components = connected_components(links.union(more).union(equal))
    return sketched.join(components, "id", "left").select(
        F.col("id").alias(row_id), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that lead their group of similar documents, or have no id to be grouped by."""
    grouped = similar_documents(docs).select("doc_id", "component_id").where("doc_id <> component_id").distinct()
    return docs.join(grouped, "doc_id", "left_anti").select(*docs.columns)


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return similar_documents(read_documents(spark, root))
