"""Token counts of whole texts, however long.

Ordinary texts are counted word by word: the tokenizer drops white space and never lets a token
cross it, so a text has as many tokens as its words have, and the count of a word seen before is
looked up. The tokenizer also ignores case and starts a new token where punctuation follows a letter,
so most new words need its merges only, not a whole encoding.

A huge text is encoded in overlapping chunks with token offsets. Two neighbouring
chunks are spliced at a boundary that both encodings have and that white space precedes: nothing
left of such a boundary can change what stands right of it. If an overlap holds no such boundary,
it is widened, up to the whole rest of the text.

Null and empty texts have no tokens. Special-token strings inside a text count as the tokenizer's
default counts them. Repeated rows are counted each on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgercast.llm.documents import read_documents, sliced, tokenizer_file, whole_text

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
MAX_TOKENS = 2_048
_KNOWN_WORDS = 200_000
_LONG_WORD = 64
#: A letter, then punctuation up to the end. Apostrophes can belong to the letters beside them, and <, > and | to special tokens.
_PUNCTUATED = re.compile(r"(.*[A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:;=?@\[-`{}~]+)", re.DOTALL)


class WordTokens(dict[str, int]):
    """Tokens of a word, counted when it is first looked up; short words are remembered."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(word) <= _LONG_WORD:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        if word.isascii() and word.isalpha():
            return len(self.merge(word)) if word.islower() else self[word.lower()]
        if parts := _PUNCTUATED.fullmatch(word):
            return self[parts[1]] + self[parts[2]]
        return len(self.tokenizer.encode(word, add_special_tokens=False))


class TokenCounter:
    """Counts tokens with one tokenizer."""

    def __init__(self, tokenizer: Tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        self.word_tokens = WordTokens(tokenizer)

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        return [self.count_words(text) if len(text) <= self.chunk else self.count_huge(text) for text in texts]

    def count_words(self, text: str) -> int:
        """Tokens of a text, word by word."""
        return sum(map(self.word_tokens.__getitem__, text.replace("\n", " ").split(" ")))

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Start of every token of ``text[begin:end]``, as positions in ``text``."""
        offsets = self.tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.array([start for start, _ in offsets], dtype=np.int64) + begin

    def count_huge(self, text: str) -> int:
        """Tokens of a text that is encoded chunk by chunk."""
        total, spliced, begin, end = 0, 0, 0, min(self.chunk, len(text))
        left = self._starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                right_begin, right_end = max(spliced, end - overlap), min(len(text), end + self.chunk)
                right = self._starts(text, right_begin, right_end)
                at = self._common_boundary(text, left, right, right_begin)
                if at is not None:
                    total += int(np.searchsorted(left, at) - np.searchsorted(left, spliced))
                    break
                if right_begin == spliced:  # the right chunk covers all that is not yet spliced
                    at = spliced
                    break
                overlap *= 4
            spliced, left, end = at, right, right_end
        return total + len(left) - int(np.searchsorted(left, spliced))

    @staticmethod
    def _common_boundary(text: str, left: np.ndarray, right: np.ndarray, begin: int) -> int | None:
        """First position after white space at which both encodings start a token."""
        for at in np.intersect1d(left[np.searchsorted(left, begin + 1):], right):
            if text[at - 1] in " \n":
                return int(at)
        return None


@lru_cache(maxsize=2)
def _counter(tokenizer_json: bytes) -> TokenCounter:
    return TokenCounter(Tokenizer.from_str(tokenizer_json.decode()))


def token_count(text: Column, tokenizer_json: bytes) -> Column:
    """Number of tokens of a text column that is never null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_json)
        for texts in sliced(batches):
            yield pd.Series(counter.counts(texts.tolist()), dtype="int64")

    return count(text)


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = read_documents(spark, root).select(
        "doc_id",
        F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        token_count(whole_text(), tokenizer_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
