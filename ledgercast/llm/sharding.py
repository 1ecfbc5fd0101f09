"""Equal shards of a table by histogram sort.

Rows are ordered by a 63-bit key: the checksum of the text, then a hash of the row's id. Splitters
between shards are found by probing. Each round counts, over all partitions, the exact bytes
between evenly spaced candidate boundaries, keeps the boundary nearest to each wanted quantile, and
looks closer only where that boundary is off by more than the tolerance. Then every row moves
once, to its place.

Law: shards hold near equal bytes, where a row counts the UTF-8 bytes of its text plus one. Every
shard is cut into pieces of near equal bytes too, so that rows are exchanged and numbered in many
small tasks; a group of equal texts of any size is cut like all other rows. Equal texts have
neighbouring keys, so they stay together unless a boundary falls inside their group.

A null text counts as empty. Rows equal in text and id share a key and stay in one piece. Shards
of a table with few rows may be empty.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.llm.documents import read_documents, whole_text
from ledgercast.session import cut_lineage

SHARDS = 8
TOLERANCE = 0.002
MAX_PIECES = 4_096
_KEY_BITS = 63
_BITS_A_ROUND = 10


def shard_key(text: Column, row_id: Column) -> Column:
    """Checksum of the text in the upper 32 bits, a hash of the id in the lower 31."""
    return F.shiftleft(F.crc32(text), 31) + F.pmod(F.xxhash64(row_id), F.lit(1 << 31))


def find_splitters(sized: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """``parts - 1`` keys that cut ``sized`` (key, bytes) into parts of near equal bytes.

    A splitter is off by at most ``tolerance`` of a part's bytes, or by one key's rows.
    """
    level = _KEY_BITS - _BITS_A_ROUND
    found = _bytes_by_bucket(sized, level)
    total = sum(found.values())
    wanted = [total * k / parts for k in range(1, parts)]
    splitters: dict[int, int] = {}
    below = {0: 0}  # exact bytes below the first key of each interval under search
    searched = {0: found}
    while True:
        unsettled: dict[int, int] = {}
        for begin, buckets in searched.items():
            firsts = sorted(buckets)
            sums = list(accumulate((buckets[b] for b in firsts), initial=below[begin]))
            for k, goal in enumerate(wanted):
                if k in splitters or not sums[0] <= goal <= sums[-1] or not firsts:
                    continue
                at = min(max(bisect_left(sums, goal), 1), len(firsts))
                near = min((at - 1, at), key=lambda i: abs(sums[i] - goal))
                if abs(sums[near] - goal) <= tolerance * total / parts or not level:
                    splitters[k] = firsts[near] << level if near < len(firsts) else (firsts[-1] + 1) << level
                else:
                    unsettled[firsts[at - 1]] = sums[at - 1]
        if not unsettled:
            return sorted(splitters.get(k, 0) for k in range(parts - 1))
        closer = max(0, level - _BITS_A_ROUND)
        counted = _bytes_by_bucket(sized.where(F.shiftright("key", level).isin(list(unsettled))), closer)
        searched = {begin: {} for begin in unsettled}
        for bucket, size in counted.items():
            searched[bucket >> (level - closer)][bucket] = size
        below, level = unsettled, closer


def _bytes_by_bucket(sized: DataFrame, level: int) -> dict[int, int]:
    """Exact bytes between candidate boundaries, which are 2**level keys apart."""
    counts = sized.groupBy(F.shiftright("key", level).alias("bucket")).agg(F.sum("bytes").alias("bytes"))
    return {row["bucket"]: row["bytes"] for row in counts.collect()}


def _count_not_above(splitters: list[int], key: Column) -> Column:
    """How many of the ascending splitters are at most ``key``, by halving steps."""
    if not splitters:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]
    padded = F.lit(np.array(splitters + [(1 << 63) - 1] * (2 * steps[0] - len(splitters)), dtype="int64"))
    return F.aggregate(
        F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(padded, at + step - 1) <= key, at + step).otherwise(at)
    )


def shard_rows(
    df: DataFrame, row_id: str, text: str, shards: int = SHARDS, tolerance: float = TOLERANCE
) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot``, the row's gapless position in its shard."""
    spark = df.sparkSession
    pieces = min(MAX_PIECES // shards, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    body = whole_text(text)
    key = shard_key(body, F.col(row_id))
    sized = cut_lineage(df.select(key.alias("key"), (F.octet_length(body) + F.lit(1)).cast("long").alias("bytes")))
    splitters = find_splitters(sized, shards * pieces, tolerance)

    rows = dict(sized.groupBy(_count_not_above(splitters, F.col("key")).alias("piece")).count().collect())
    before = [0] * (shards * pieces)
    for k in range(1, shards * pieces):
        before[k] = before[k - 1] + rows.get(k - 1, 0) if k % pieces else 0

    placed = df.withColumn("_key", key).withColumn("_piece", _count_not_above(splitters, F.col("_key")))
    order = Window.partitionBy("_piece").orderBy("_key", row_id)
    before_piece = F.get(F.lit(np.array(before, dtype="int64")), F.col("_piece"))
    return placed.withColumns({
        "shard": F.floor(F.col("_piece") / pieces).cast("int"),
        "slot": before_piece + F.row_number().over(order) - 1,
    }).drop("_key", "_piece")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    body = whole_text()
    docs = read_documents(spark, root).select(
        "doc_id", "text", (F.octet_length(body) + F.lit(1)).cast("long").alias("size"), F.crc32(body).alias("text_crc32")
    )
    return shard_rows(docs, "doc_id", "text").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
