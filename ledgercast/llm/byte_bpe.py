"""Byte-level BPE encoding as a tree reduction, and decoding.

A long text is halved until its parts are short. Parts are encoded on their own and neighbours are
joined: encodings form a monoid once the join mends the seam. The join takes a window on both
sides of the seam and lets it grow until each end lies where white space follows another
character. The split pattern starts a new match at every such place whatever stands around it, so
the tokens outside the window are final, and only the window is encoded again. A text without any
such place ends up encoded whole.

Null and empty texts have no ids and decode to no bytes. Token ids are kept as little-endian
unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.documents import read_documents, sliced, tokenizer_file, whole_text

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
LEAF_IDS = 65_536
_WINDOW = 128
_SEAM = re.compile(r"\S[ \n]")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Encoding of a rank file's content, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def encode_text(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``: halves encoded on their own, then joined."""
    if len(text) <= leaf:
        return encoding.encode_ordinary(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    return join_encodings(encoding, left, encode_text(encoding, left, leaf), right, encode_text(encoding, right, leaf))


def join_encodings(
    encoding: tiktoken.Encoding, left: str, left_ids: list[int], right: str, right_ids: list[int]
) -> list[int]:
    """Ids of ``left + right`` from the ids of both; encodes again only around the seam."""
    begin, end = _last_seam(left), _first_seam(right)
    kept = len(left_ids) - len(encoding.encode_ordinary(left[begin:]))
    gone = len(encoding.encode_ordinary(right[:end]))
    return left_ids[:kept] + encoding.encode_ordinary(left[begin:] + right[:end]) + right_ids[gone:]


def _first_seam(text: str) -> int:
    found = _SEAM.search(text)
    return found.start() + 1 if found else len(text)


def _last_seam(text: str) -> int:
    window = _WINDOW
    while True:
        begin = max(0, len(text) - window)
        if found := _SEAM.search(text, begin):
            return found.start() + 1
        if not begin:
            return 0
        window *= 2


def decode_ids(encoding: tiktoken.Encoding, ids: np.ndarray, leaf: int = LEAF_IDS) -> bytes:
    """Bytes of the tokens: halves are decoded on their own and concatenated."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode_ids(encoding, ids[:middle], leaf) + decode_ids(encoding, ids[middle:], leaf)


def round_trip(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column that is never null, and the bytes that they decode to.

    The vocabulary lives as long as a task, so that workers which go on to other jobs do not keep it.
    """

    @F.pandas_udf("token_ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks)
        for texts in sliced(batches):
            ids = [np.array(encode_text(encoding, text), dtype="<u4") for text in texts]
            yield pd.DataFrame({
                "token_ids": [x.tobytes() for x in ids], "decoded": [decode_ids(encoding, x) for x in ids],
            })

    return code(text)


def encode_round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: doc_id, its token ids and the bytes that they decode to."""
    coded = docs.select("doc_id", round_trip(whole_text(), ranks).alias("coded"))
    return coded.select("doc_id", "coded.token_ids", "coded.decoded")


def digest_round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the decoded bytes."""
    return encode_round_trip(docs, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of every document through the multilingual vocabulary."""
    return digest_round_trip(read_documents(spark, root), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
