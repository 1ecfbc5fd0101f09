"""Finding benchmark passages in documents with Aho-Corasick automata.

Questions and answers are cut into windows of ten words (a shorter item is one window). All
windows go into one automaton, which every task builds once and which reads each document once.
If that automaton would be too large for a task's memory, the windows are dealt over several. A task
then holds one automaton at a time, reads many documents with it, and joins what each of them found.
Documents and items are normalised alike: A-Z lower-cased, words are runs of ASCII digits,
letters and all non-ASCII characters, joined by single spaces. Matches are mapped back to the
words of the document and to their character positions in the original text.

Null and empty texts have no words and are never hit. An item without words matches nothing, and
items with the same text are all reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.documents import read_documents, whole_text
from ledgercast.session import table_path

WINDOW_WORDS = 10
#: Bytes of windows in one automaton, which then takes about 190 MB of memory.
MAX_WINDOW_BYTES = 4_000_000
#: Characters of text that a task reads with one automaton before it builds the next.
_GATHERED_CHARACTERS = 32_000_000
#: Of each byte: itself if it belongs to a word (A-Z lower-cased), else a space.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
_WORD = re.compile(rb"[^ ]+")
_LONG_WORD = 1_000

HITS = "n_words long, n_hit long, items array<string>, spans array<struct<begin:int,end:int>>"


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text; very long ones as digests, which keeps the automaton shallow."""
    words = text.encode().translate(_WORD_BYTES).split()
    if max(map(len, words), default=0) > _LONG_WORD:
        words = [w if len(w) <= _LONG_WORD else b"\0" + xxhash.xxh3_128_digest(w).hex().encode() for w in words]
    return words


def benchmark_windows(
    items: Iterable[tuple[str, str]], max_bytes: int = MAX_WINDOW_BYTES, size: int = WINDOW_WORDS
) -> Iterator[dict[str, set[str]]]:
    """Ids of the items that hold each window, by the window's normalised text, in parts of limited size."""
    found: dict[str, set[str]] = {}
    held = 0
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            window = _joined(words[k:k + size])
            if found and held + len(window) > max_bytes:
                yield found
                found, held = {}, 0
            held += 1 if window in found else len(window)
            found.setdefault(window, set()).add(item)
    yield found


def _joined(words: list[bytes]) -> str:
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


class PassageScanner:
    """The automaton over one part of the benchmark's windows."""

    def __init__(self, windows: dict[str, set[str]]):
        self.automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            self.automaton.add_word(window, (len(window), items))
        if windows:
            self.automaton.make_automaton()

    def scan(self, text: str) -> tuple[np.ndarray, set[str]]:
        """Which words of a text are hit, and the items found."""
        words = words_of(text)
        nothing = np.zeros(len(words), dtype=bool), set()
        if not words or not len(self.automaton):
            return nothing
        joined = _joined(words)
        matches = [(end - size + 1, end, items) for end, (size, items) in self.automaton.iter(joined)]
        if not matches:
            return nothing
        # a window starts at the space before its first word and ends at the space after its last
        spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), dtype=np.uint8) == 0x20)
        edges = np.zeros(len(spaces), dtype=np.int64)
        np.add.at(edges, np.searchsorted(spaces, [begin for begin, _, _ in matches]), 1)
        np.add.at(edges, np.searchsorted(spaces, [end for _, end, _ in matches]), -1)
        return np.cumsum(edges)[:-1] > 0, {item for _, _, ids in matches for item in ids}


def _original_spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character positions of each unbroken run of hit words."""
    raw = text.encode()
    edges = np.array([m.span() for m in _WORD.finditer(raw.translate(_WORD_BYTES))])
    turns = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    characters = np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)
    return [
        (int(characters[edges[a, 0]]) - 1, int(characters[edges[b - 1, 1] - 1]))
        for a, b in zip(turns[::2], turns[1::2])
    ]


def benchmark_items(benchmark: DataFrame) -> tuple[tuple[str, str], ...]:
    """The items as (id, text)."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    return tuple(sorted((item or "", text) for item, text in items.collect()))


def _gathered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same texts in fewer, larger batches."""
    held, size = [], 0
    for texts in batches:
        held.append(texts)
        size += int(texts.str.len().sum())
        if size >= _GATHERED_CHARACTERS:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def _scan_all(texts: pd.Series, scanners: Iterable[PassageScanner]) -> list[tuple[np.ndarray, set[str]]]:
    """Hit words and items of each text, over all parts of the benchmark."""
    found = None
    for scanner in scanners:
        new = [scanner.scan(text) for text in texts]
        found = [(a | b, x | y) for (a, x), (b, y) in zip(found, new)] if found else new
        del scanner  # before the next one is built
    return found


def passage_hits(text: Column, items: tuple[tuple[str, str], ...], max_bytes: int = MAX_WINDOW_BYTES) -> Column:
    """What of the benchmark a text column holds that is never null: the struct ``HITS``."""

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        first, *more = islice(benchmark_windows(items, max_bytes), 2)
        only = None if more else [PassageScanner(first)]
        del first, more
        for texts in batches if only else _gathered(batches):
            found = _scan_all(texts, only or map(PassageScanner, benchmark_windows(items, max_bytes)))
            yield pd.DataFrame({
                "n_words": [len(hit) for hit, _ in found], "n_hit": [int(hit.sum()) for hit, _ in found],
                "items": [sorted(ids) for _, ids in found],
                "spans": [
                    [{"begin": a, "end": b} for a, b in _original_spans(text, hit)] if ids else []
                    for text, (hit, ids) in zip(texts, found)
                ],
            })

    return scan(text)


def scan_for_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the column ``hits`` (see ``HITS``)."""
    return docs.withColumn("hits", passage_hits(whole_text(), benchmark_items(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return docs.where(passage_hits(whole_text(), benchmark_items(benchmark))["n_hit"] == 0)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return scan_for_passages(read_documents(spark, root).select("doc_id", "text"), benchmark).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )
