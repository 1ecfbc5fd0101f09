"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. What a line looks like, and what the lines before and
after it look like, speak for one label; the chain adds how labels follow each other. The
forward-backward pass gives each line's probability of being good, and the document's score is
their mean, weighted by line length.

Labels exist for documents only, so in training every line carries its document's label. The field
is fitted on a bounded sample: ``TRAIN_ROWS`` labels, chosen by a hash of their document's id, and of each of
their documents a run of at most ``TRAIN_LINES`` lines and ``TRAIN_CHARS`` characters that begins anywhere in
the text. Scores read whole texts and nothing else about a document.

A null or empty text is one empty line and gets the score of such a line. Labels that are null or
belong to no document are ignored; without any labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.documents import read_documents, sliced, whole_text
from ledgercast.session import table_path

TRAIN_ROWS = 4_000
TRAIN_LINES = 64
TRAIN_CHARS = 20_000
LEAST_SCORE = 0.3
FOLDS = 5

_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_SPACES = b" \t\r\v\f"
_SENTENCE = b".,;:?'\"()-"
_SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in _SENTENCE)
N_FEATURES = 9


def line_features(line: str) -> tuple[float, ...]:
    """Length, character mix and repetition of one line."""
    raw = line.encode()
    size = len(raw)
    if not size:
        return (0.0,) * (N_FEATURES - 1) + (1.0,)
    words = raw.split()
    n = max(1, len(words))
    return (
        np.log1p(size) / 5,
        1 - len(raw.translate(None, _UPPER)) / size,
        1 - len(raw.translate(None, _DIGITS)) / size,
        1 - len(raw.translate(None, _SYMBOLS)) / size,
        1 - len(raw.translate(None, _SENTENCE)) / size,
        min(3.0, size / n / 10),
        1 - len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        0.0,
    )


def chain_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Per line: its features beside those of both neighbours and a constant; and its length."""
    lines = text.split("\n")
    own = np.array([line_features(line) for line in lines])
    edge = np.zeros((1, N_FEATURES))
    before, after = np.vstack((edge, own[:-1])), np.vstack((own[1:], edge))
    return np.hstack((own, before, after, np.ones((len(lines), 1)))), np.array([len(x) + 1.0 for x in lines])


@dataclass(frozen=True)
class LineField:
    """Weights of the label "good", and the scores of label pairs (from, to)."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, chains: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Each line's probability of being good, and the expected number of each label pair."""
        found: list[np.ndarray] = [np.empty(0)] * len(chains)
        expected = np.zeros((2, 2))
        order = sorted(range(len(chains)), key=lambda k: len(chains[k]))
        at = 0
        while at < len(order):  # chains of similar length together
            longest = max(8, 2 * len(chains[order[at]]))
            group = [k for k in order[at:at + 4_096] if len(chains[k]) <= longest]
            at += len(group)
            good, pairs = self._forward_backward([chains[k] @ self.weights for k in group])
            expected += pairs
            for k, row in zip(group, good):
                found[k] = row[:len(chains[k])]
        return found, expected

    def _forward_backward(self, scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in scores])
        n, longest = len(scores), lengths.max()
        odds = np.zeros((longest, n))
        for k, s in enumerate(scores):
            odds[:len(s), k] = s
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        emit = np.stack((1 - good, good), axis=2)
        step = np.exp(self.pairs - self.pairs.max())
        forward, backward = np.empty((longest, n, 2)), np.ones((longest, n, 2))
        forward[0] = emit[0]
        for t in range(1, longest):
            forward[t] = forward[t - 1] @ step * emit[t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            inside = (t + 1 < lengths)[:, None]
            back = (backward[t + 1] * emit[t + 1]) @ step.T
            backward[t] = np.where(inside, back / back.sum(axis=1, keepdims=True), 1.0)
        both = forward * backward
        both /= both.sum(axis=2, keepdims=True)
        joint = forward[:-1, :, :, None] * step * (backward[1:] * emit[1:])[:, :, None, :]
        joint /= np.maximum(joint.sum(axis=(2, 3), keepdims=True), 1e-300)
        real = np.arange(1, longest)[:, None] < lengths
        return both[:, :, 1].T, joint[real].sum(axis=0)

    def score(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean probability of a good line, per text."""
        chains, sizes = zip(*map(chain_features, texts)) if texts else ((), ())
        good, _ = self.marginals(list(chains))
        return np.array([float(g @ size / size.sum()) for g, size in zip(good, sizes)])


def fit_line_field(texts: list[str], labels: list[int], rounds: int = 200, penalty: float = 1e-4) -> LineField:
    """Maximum-likelihood field for texts whose lines all carry their text's label (0 or 1)."""
    chains = [chain_features(text)[0] for text in texts]
    field = LineField(np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    if not chains:
        return field
    spreads = np.vstack(chains).std(axis=0)
    spreads[spreads < 1e-6] = 1.0
    chains = [chain / spreads for chain in chains]
    rows = np.vstack(chains)
    truth = np.repeat(np.array(labels, dtype=float), [len(c) for c in chains])
    seen = np.zeros((2, 2))
    for chain, label in zip(chains, labels):
        seen[label, label] += len(chain) - 1
    theta = np.zeros(len(field.weights) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        field = LineField(theta[:-4], theta[-4:].reshape(2, 2))
        good, pairs = field.marginals(chains)
        slope = np.concatenate((rows.T @ (truth - np.concatenate(good)), (seen - pairs).ravel())) / len(rows)
        slope -= penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return LineField(theta[:-4] / spreads, theta[-4:].reshape(2, 2))


def held_out(row_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.crc32(row_id.cast("string")) % FOLDS == 0


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> LineField:
    """Fits the field on a bounded sample of the labelled documents that are not held out."""
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    sample = usable.distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # the sample has max_rows rows at most
    lines = F.split(whole_text(), "\n")
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.size(lines) - TRAIN_LINES, F.lit(0)) + 1).cast("int") + 1
    run = F.left(F.array_join(F.slice(lines, begin, TRAIN_LINES), "\n"), F.lit(TRAIN_CHARS))
    rows = sorted(chosen.select("doc_id", run.alias("text"), "quality").collect())
    return fit_line_field([row["text"] for row in rows], [row["quality"] for row in rows])


def quality_score(text: Column, field: LineField) -> Column:
    """Quality, 0 to 1, of a text column that is never null."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in sliced(batches):
            yield pd.Series(field.score(texts.tolist()))

    return score(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the field does not reject."""
    return docs.where(quality_score(whole_text(), train_on(docs, labels)) >= LEAST_SCORE)


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_documents(spark, root)
    field = train_on(docs, spark.read.parquet(table_path(root, "labels")))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(whole_text(), field).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
