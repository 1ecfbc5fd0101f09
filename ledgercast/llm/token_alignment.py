"""How the tokens of two tokenizers correspond, per document and over a whole corpus.

Both tokenizers cut the same bytes. Where a token of either ends at the same byte, the texts before
and after it correspond on their own. An interval is divided at such a shared end near its middle,
found by bisection, and both halves are divided again; an interval without a shared end inside is a
group. All intervals of one depth are divided at once. Every token of one side in a group is linked
with every token of the other side.

The corpus then tells which links are typical: a pair of token ids counts the documents that hold
it linked. Documents are aligned in chunks. A chunk keeps each of its pairs once, asks for the
counts of these pairs, and adds them up for its documents, so a pair that every document holds
costs one row a chunk and not one a document.

Null and empty texts have no tokens, and neither have texts that one of the tokenizers does not
give back byte by byte (after the space that both put in front). They are returned with zeros.
Special-token strings inside a text are plain text. Repeated rows are aligned and counted each on
their own, rows with a null id like others. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgercast.llm.byte_bpe import load_encoding
from ledgercast.llm.documents import read_documents, tokenizer_file, whole_text
from ledgercast.session import run_folder

CHUNK_CHARS = 2_000_000
#: Links that are listed at once, so that long groups stay within memory.
BLOCK_LINKS = 4_000_000
_ALIGNED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary,
 chunk long, pairs array<long>, pair_docs array<long>"""
_SCORED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
 groups_sha256 string"""


def _shared_end_near_middle(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per interval ``low:high`` of A's tokens, one whose end B shares, the interval's own end apart; else -1."""
    found = np.full(len(low), -1, dtype=np.int64)
    last, reach = high - 1, 0
    open_ = np.flatnonzero(last > low)
    while len(open_):
        middle = (low[open_] + last[open_]) // 2
        begin, end = np.maximum(low[open_], middle - reach), np.minimum(last[open_], middle + reach + 1)
        size = end - begin
        probe = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
        hit = ends_b[np.searchsorted(ends_b, ends_a[probe])] == ends_a[probe]
        found[np.repeat(open_, size)[hit]] = probe[hit]
        open_ = open_[(found[open_] < 0) & (size < last[open_] - low[open_])]
        reach = 4 * reach + 2
    return found


def token_groups(
    ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of A and of B up to the end of each group.

    ``ends_a`` and ``ends_b`` are the byte ends of the tokens of texts that follow each other;
    text ``k`` has A's tokens ``bounds_a[k]:bounds_a[k + 1]``, and B's likewise.
    """
    some = bounds_a[1:] > bounds_a[:-1]
    low, high = bounds_a[:-1][some], bounds_a[1:][some]
    low_b, high_b = bounds_b[:-1][some], bounds_b[1:][some]
    groups_a, groups_b = [high[:0]], [high_b[:0]]
    while len(low):
        cut = _shared_end_near_middle(ends_a, ends_b, low, np.where(high_b - low_b > 1, high, low + 1))
        leaf = cut < 0
        groups_a.append(high[leaf])
        groups_b.append(high_b[leaf])
        low, high, low_b, high_b, cut = low[~leaf], high[~leaf], low_b[~leaf], high_b[~leaf], cut[~leaf] + 1
        cut_b = np.searchsorted(ends_b, ends_a[cut - 1]) + 1
        # the halves stay in the order of the text, which keeps the bisection's steps close together
        low, high = np.stack([low, cut], axis=1).ravel(), np.stack([cut, high], axis=1).ravel()
        low_b, high_b = np.stack([low_b, cut_b], axis=1).ravel(), np.stack([cut_b, high_b], axis=1).ravel()
    return np.sort(np.concatenate(groups_a)), np.sort(np.concatenate(groups_b))


@dataclass
class ChunkAlignment:
    """Groups and links of a run of texts; ``*_of_text`` arrays have one entry per text."""

    tokens_a: np.ndarray
    tokens_b: np.ndarray
    groups_of_text: np.ndarray
    links_of_text: np.ndarray
    digests: list[str]
    #: Distinct pairs of each text after each other: text, pair (A's id * 65536 + B's id), how often linked.
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray


class TokenAligner:
    """Encodes texts with a byte-level BPE vocabulary (A) and a piece model (B) and aligns the tokens."""

    def __init__(self, ranks: bytes, piece_model: bytes):
        self.encoding = load_encoding(ranks)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        size_a, size_b = self.encoding.n_vocab, self.pieces.get_piece_size()
        self.bytes_a = [b""] * size_a
        for token in self.encoding.token_byte_values():
            self.bytes_a[self.encoding.encode_single_token(token)] = token
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.pieces.id_to_piece, range(size_b)))
        ]
        self.lengths_a, self.lengths_b = (np.array([*map(len, table)]) for table in (self.bytes_a, self.bytes_b))
        # what an id writes into the digest: inside and at the end of its side of a group
        self.written = [b"%d%s" % (k, sign) for size, signs in ((size_a, (b",", b"|")), (size_b, (b",", b";")))
                        for sign in signs for k in range(size)]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if one of them loses a byte."""
        if not text:
            return [], []
        whole, ids_a, ids_b = (" " + text).encode(), self.encoding.encode_ordinary(" " + text), self.pieces.encode(text)
        same = whole == b"".join(map(self.bytes_a.__getitem__, ids_a)) == b"".join(map(self.bytes_b.__getitem__, ids_b))
        return (ids_a, ids_b) if same else ([], [])

    def align(self, texts: list[str]) -> ChunkAlignment:
        encoded = [self.encode(text) for text in texts]
        (ids_a, bounds_a), (ids_b, bounds_b) = (
            (np.concatenate([np.array(e[side], dtype=np.int64) for e in encoded]),
             np.concatenate([[0], np.cumsum([len(e[side]) for e in encoded])]))
            for side in (0, 1)
        )
        groups_a, groups_b = token_groups(
            np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b]), bounds_a, bounds_b
        )
        size_a, size_b = np.diff(groups_a, prepend=0), np.diff(groups_b, prepend=0)
        ends = np.searchsorted(groups_a, bounds_a, side="right")
        links = np.concatenate([[0], np.cumsum(size_a * size_b)])
        text, pair, times = self._pairs(ids_a, ids_b, bounds_a, size_a, size_b, groups_b)
        return ChunkAlignment(
            np.diff(bounds_a), np.diff(bounds_b), np.diff(ends), np.diff(links[ends]),
            self._digests(ids_a, ids_b, bounds_a + bounds_b, size_a, size_b, groups_a, groups_b), text, pair, times,
        )

    def _digests(self, ids_a, ids_b, bounds, size_a, size_b, groups_a, groups_b) -> list[str]:
        """SHA-256 of ``a1,a2|b1;a3|b2`` per text, empty for texts without tokens."""
        shown_a, shown_b = ids_a.copy(), ids_b + 2 * len(self.bytes_a)
        shown_a[groups_a - 1] += len(self.bytes_a)
        shown_b[groups_b - 1] += len(self.bytes_b)
        order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        order[np.arange(len(ids_a)) + np.repeat(groups_b - size_b, size_a)] = shown_a
        order[np.arange(len(ids_b)) + np.repeat(groups_a, size_b)] = shown_b
        written = [self.written[k] for k in order.tolist()]
        return [
            hashlib.sha256(b"".join(written[begin:end])[:-1]).hexdigest() if end > begin else ""
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
        ]

    def _pairs(self, ids_a, ids_b, bounds_a, size_a, size_b, groups_b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked pairs of each text, and how often each is linked there."""
        partners, first = np.repeat(size_b, size_a), np.repeat(groups_b - size_b, size_a)
        left = (np.repeat(np.arange(len(bounds_a) - 1), np.diff(bounds_a)) << 32) + (ids_a << 16)
        blocks = np.cumsum(partners) // BLOCK_LINKS
        edges = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(ids_a)]])
        codes, times = [], []
        for begin, end in zip(edges[:-1], edges[1:]):
            n = partners[begin:end]
            right = np.arange(n.sum()) + np.repeat(first[begin:end] - (np.cumsum(n) - n), n)
            code, count = np.unique(np.repeat(left[begin:end], n) + ids_b[right], return_counts=True)
            codes.append(code)
            times.append(count)
        code, count = np.concatenate(codes), np.concatenate(times)
        if len(codes) > 1:
            code, where = np.unique(code, return_inverse=True)
            count = np.bincount(where, weights=count).astype(np.int64)
        return code >> 32, code & 0xFFFFFFFF, count


def _chunk_rows(doc_ids: pd.Series, found: ChunkAlignment, chunk: int) -> pd.DataFrame:
    """One row per text; the first one also carries the chunk's distinct pairs."""
    pairs, where = np.unique(found.pair, return_inverse=True)
    links = np.stack([where, found.times], axis=1).astype("<u4")
    edges = np.searchsorted(found.text, np.arange(len(doc_ids) + 1))
    rest = [None] * (len(doc_ids) - 1)
    return pd.DataFrame({
        "doc_id": doc_ids.array, "n_a": found.tokens_a, "n_b": found.tokens_b, "n_groups": found.groups_of_text,
        "n_links": found.links_of_text, "groups_sha256": found.digests,
        "links": [links[begin:end].tobytes() for begin, end in zip(edges[:-1], edges[1:])],
        "chunk": chunk, "pairs": [pairs, *rest], "pair_docs": [np.bincount(where, minlength=len(pairs)), *rest],
    })


def align_tokens(docs: DataFrame, ranks: bytes, piece_model: bytes, folder: str) -> DataFrame:
    """Aligns every text of ``docs`` (doc_id, text) and writes the result to the new ``folder``."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, chunk = TokenAligner(ranks, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHUNK_CHARS):
                yield _chunk_rows(part["doc_id"].astype("Int64"), aligner.align(part["text"].tolist()), chunk)
                chunk += 1

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    rows.mapInPandas(align, _ALIGNED).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _chunk_pairs(aligned: DataFrame) -> DataFrame:
    listed = aligned.where("pairs IS NOT NULL")
    return listed.select("chunk", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "entry")).select(
        "chunk", "place", F.col("entry.pairs").alias("pair"), F.col("entry.pair_docs").alias("docs")
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair of ids: in how many documents, and whether no partner of A's id has more.

    The partners of one id are compared in one task; there are at most as many as B has ids.
    """
    counted = _chunk_pairs(aligned).groupBy("pair").agg(F.sum("docs").alias("n_docs"))
    rivals = Window.partitionBy(F.shiftright("pair", 16))
    return counted.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(rivals))


def score_links(aligned: DataFrame) -> DataFrame:
    """Per document its tokens, groups and links, how many links are the best of A's id, and the sum of their counts."""

    def score(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("place")
        counts, best = known["n_docs"].to_numpy(), known["is_best"].to_numpy(dtype=bool)
        links = [np.frombuffer(x, dtype="<u4").reshape(-1, 2).astype(np.int64) for x in docs["links"]]
        return docs.assign(
            n_best=[int(x[best[x[:, 0]], 1].sum()) for x in links],
            count_sum=[int(x[:, 1] @ counts[x[:, 0]]) for x in links],
        )[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]

    known = _chunk_pairs(aligned).join(pair_counts(aligned), "pair").select(
        F.col("chunk").alias("asked_by"), "place", "n_docs", "is_best"
    )
    docs = aligned.drop("pairs", "pair_docs")
    return docs.groupBy("chunk").cogroup(known.groupBy("asked_by")).applyInPandas(score, _SCORED)


def align_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of every document between the English byte-level vocabulary and the piece model."""
    aligned = align_tokens(
        read_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"),
        run_folder(spark, "token_alignment"),
    )
    return score_links(aligned)
