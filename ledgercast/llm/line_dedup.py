"""Removing lines that repeat across documents, by probing perfect-hash arrays.

A line counts as repeated if its key (white space stripped at both ends, A-Z lower-cased) has at
least ten characters and occurs in two or more documents. All lines with that key go, except in
the document with the smallest id that holds it.

The distinct repeated keys, as 96-bit hashes, are dealt into shards of bounded size. Over each
shard a minimal perfect hash is built, and it indexes compact arrays: fingerprint, line count and
owning document. Documents do not join lines: they send the hashes of their lines past the arrays
of the shard that each hash belongs to. A shard whose lines occur very often is copied to as many
tasks as its counts call for, so a line that stands in every document is no hot spot.

A null or empty text is one empty line. A null id owns no lines and loses none. Rows that share an
id count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.documents import read_documents, sliced, unused_name, whole_text
from ledgercast.session import cut_lineage

LEAST_CHARS = 10
KEYS_A_SHARD = 50_000
PROBES_A_TASK = 1_000_000
_WHITE = b" \t\n\v\f\r"
_HASHES = np.dtype([("h", "<i8"), ("fp", "<i4")])
_ENTRY = np.dtype([("fp", "<i4"), ("lines", "<i4"), ("owner", "<i8")])


def line_hashes(text: str) -> np.ndarray:
    """96-bit hash of each line's key; zeros for lines too short to count as repeated."""
    out = np.zeros(text.count("\n") + 1, dtype=_HASHES)
    for k, line in enumerate(text.encode().lower().split(b"\n")):
        key = line.strip(_WHITE)
        if len(key) >= LEAST_CHARS and (len(key) >= 4 * LEAST_CHARS or len(key.decode()) >= LEAST_CHARS):
            out[k] = np.frombuffer(xxhash.xxh3_128_digest(key), dtype=_HASHES, count=1)[0]
    return out


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys, in levels of bit arrays.

    A key gets the bit that its hash names on the first level where no other key wants that bit;
    its index is the number of bits set before that one.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sizes = np.cumsum([0] + [int(bits.sum()) for bits in levels])
        self.ranks = [np.cumsum(bits) - 1 + before for bits, before in zip(levels, sizes)]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(33)
        mixed *= np.uint64(0xC4CEB9FE1A85EC53)
        return (mixed >> np.uint64(20)) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            slots = cls._slot(keys, len(levels), 2 * len(keys))
            wanted = np.bincount(slots.astype(np.int64), minlength=2 * len(keys))
            levels.append(wanted == 1)
            keys = keys[wanted[slots] > 1]
        return cls(levels)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key; -1 or any index for a key that was not built in."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            slots = self._slot(keys[left], level, len(bits))
            hit = bits[slots]
            found[left[hit]] = ranks[slots[hit]]
            left = left[~hit]
        return found

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], dtype="<i4")
        return sizes.tobytes() + b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, raw: bytes) -> PerfectHash:
        n = int(np.frombuffer(raw, "<i4", 1)[0])
        sizes, at, levels = np.frombuffer(raw, "<i4", n, 4), 4 + 4 * n, []
        for size in sizes.tolist():
            packed = np.frombuffer(raw, np.uint8, -(-size // 8), at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels)


def _mixed(h: pd.Series | np.ndarray, fp: pd.Series | np.ndarray) -> np.ndarray:
    """One 64-bit key of both parts of a hash, so that keys equal in one part only stay distinct."""
    parts = np.asarray(h, dtype=np.int64).view(np.uint64), np.asarray(fp, dtype=np.int64).view(np.uint64)
    return parts[0] ^ (parts[1] * np.uint64(0x9E3779B97F4A7C15))


def _build_shard(entries: pd.DataFrame) -> pd.DataFrame:
    keys = _mixed(entries["h"], entries["fp"])
    perfect = PerfectHash.build(keys)
    arrays = np.zeros(len(keys), dtype=_ENTRY)
    at = perfect.index(keys)
    arrays["fp"][at], arrays["owner"][at] = entries["fp"], entries["owner"]
    arrays["lines"][at] = entries["lines"].clip(upper=2**31 - 1)
    return pd.DataFrame({
        "shard": entries["shard"].iloc[:1], "lines": [int(entries["lines"].sum())],
        "hashes": [perfect.to_bytes()], "arrays": [arrays.tobytes()],
    })


def _line_rows(docs: DataFrame, row_id: str, text: str) -> DataFrame:
    """One row per line that is long enough: id, h, fp."""

    @F.pandas_udf("array<struct<h:long,fp:int>>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in sliced(batches):
            yield texts.map(lambda t: [{"h": h, "fp": fp} for h, fp in line_hashes(t).tolist() if h])

    lines = docs.where(F.col(row_id).isNotNull()).select(
        F.col(row_id).cast("long").alias("id"), F.explode(hashes(whole_text(text))).alias("line")
    )
    return lines.select("id", "line.h", "line.fp")


def build_line_index(lines: DataFrame) -> DataFrame:
    """One row per shard: the perfect hash over its repeated lines and the arrays that it indexes."""
    repeated = cut_lineage(
        lines.groupBy("h", "fp").agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.count("*").alias("lines"))
        .where("owner < last").drop("last")
    )
    shards = 1 + repeated.count() // KEYS_A_SHARD
    return cut_lineage(
        repeated.withColumn("shard", F.pmod("h", F.lit(shards)))
        .groupBy("shard").applyInPandas(_build_shard, "shard long, lines long, hashes binary, arrays binary")
        .withColumn("n_shards", F.lit(shards))
    )


def _probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated lines that their document does not own. A shard's arrays come before its probes."""
    shard, perfect, arrays = None, PerfectHash([]), np.zeros(0, dtype=_ENTRY)
    for batch in batches:
        for this, rows in batch.groupby("shard", sort=False):
            index = rows["hashes"].notna().to_numpy()
            if index.any():
                first = rows[index].iloc[0]
                shard, perfect = this, PerfectHash.from_bytes(first["hashes"])
                arrays = np.frombuffer(first["arrays"], dtype=_ENTRY)
            rows = rows[~index]
            if shard != this or not len(rows):
                continue
            at = perfect.index(_mixed(rows["h"], rows["fp"]))
            entry = arrays[at]
            lost = (at >= 0) & (entry["fp"] == rows["fp"]) & (entry["owner"] != rows["id"])
            yield rows.loc[lost, ["id", "h", "fp"]]


def repeated_lines(docs: DataFrame, row_id: str, text: str) -> DataFrame:
    """Per document that loses lines: id and ``lost``, the distinct hashes of those lines."""
    lines = _line_rows(docs, row_id, text)
    index = build_line_index(lines)
    # one small number for each shard, that is for each 50,000 distinct repeated lines
    copies = {r["shard"]: 1 + r["lines"] // PROBES_A_TASK for r in index.select("shard", "lines").collect()}
    if not copies:
        return docs.sparkSession.range(0).select("id", F.array().cast("array<struct<h:long,fp:int>>").alias("lost"))
    n_shards = index.select("n_shards").first()[0]
    of_shard = F.lit(np.array([copies.get(s, 1) for s in range(n_shards)], dtype="int32"))

    arrays = index.select(
        "shard", F.explode(F.sequence(F.lit(0), F.get(of_shard, F.col("shard").cast("int")) - 1)).alias("copy"),
        "hashes", "arrays", *[F.lit(0).cast(kind).alias(name) for name, kind in lines.dtypes],
    )
    probes = lines.withColumn("shard", F.pmod("h", F.lit(n_shards))).withColumn(
        "copy", F.pmod(F.xxhash64("id"), F.get(of_shard, F.col("shard").cast("int"))).cast("int")
    )
    dealt = arrays.unionByName(probes, allowMissingColumns=True).repartition("shard", "copy")
    lost = dealt.sortWithinPartitions("shard", "copy", F.col("hashes").isNull()).mapInPandas(
        _probe, "id long, h long, fp int"
    )
    return lost.groupBy("id").agg(F.collect_set(F.struct("h", "fp")).alias("lost"))


KEPT = "kept string, n_lines long, n_dropped long"


def _keep_lines(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
    rows = []
    for text, gone in zip(texts, lost):
        if gone is None or not len(gone):
            rows.append((text, text.count("\n") + 1, 0))
            continue
        hashes = line_hashes(text)
        drop = np.isin(hashes["h"], [x["h"] for x in gone])
        kept = [line for line, out in zip(text.split("\n"), drop) if not out]
        rows.append(("\n".join(kept), len(drop), int(drop.sum())))
    return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])


def drop_repeated_lines(
    docs: DataFrame, row_id: str = "doc_id", text: str = "text", result: str = "lines"
) -> DataFrame:
    """``docs`` with the column ``result``: the text that is kept, lines before, and lines dropped.

    Columns of ``docs`` may have any names; one that is called like ``result`` is replaced.
    """
    lost_id, lost_lines = unused_name(docs, "lost_id"), unused_name(docs, "lost")
    lost = repeated_lines(docs, row_id, text).toDF(lost_id, lost_lines)
    joined = docs.join(lost, F.col(row_id) == F.col(lost_id), "left")
    # a deterministic function would run a second time for a caller's filter on its result
    keep_lines = F.pandas_udf(_keep_lines, KEPT).asNondeterministic()
    return joined.withColumn(result, keep_lines(whole_text(text), F.col(lost_lines))).drop(lost_id, lost_lines)


def dedup_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines dropped, and the digest of what is kept."""
    kept = drop_repeated_lines(read_documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
