"""Token alignment on small made-up documents, against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from ledgercast.llm import token_alignment
from ledgercast.llm.documents import tokenizer_file

WORDS = "the unalignable naïve tokenizers, 12345 (weiß) anderswo don't"
#: Nulls, empty and blank texts, copies, text without white space, a text that holds the piece model's own space sign.
TEXTS = [None, "", " ", WORDS, WORDS, "x" * 3_000, "=-" * 700 + "~" * 333, "日本語🙂 " * 40, "a ▁ b", "a<s>b <|endoftext|>\x00",
         " \n\n\t  end ", " ".join(WORDS[k % 40:] for k in range(300))]


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.TokenAligner(tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))


def groups(aligner, text: str) -> list[tuple[list[int], list[int]]]:
    """Groups found by walking along both lists of tokens."""
    found, a, b, length_a, length_b = [], [], [], 0, 0
    ids_a, ids_b = map(iter, aligner.encode(text))
    for token in ids_a:
        a.append(token)
        length_a += len(aligner.bytes_a[token])
        while length_b < length_a:
            token_b = next(ids_b)
            b.append(token_b)
            length_b += len(aligner.bytes_b[token_b])
        if length_a == length_b:
            found.append((a, b))
            a, b = [], []
    return found


def expected(aligner, texts: list[str]) -> list[tuple]:
    texts = [groups(aligner, text or "") for text in texts]
    links = [Counter((x, y) for a, b in text for x in a for y in b) for text in texts]
    held = Counter(pair for text in links for pair in text)
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for text, linked in zip(texts, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in text)
        rows.append((
            sum(len(a) for a, _ in text), sum(len(b) for _, b in text), len(text), linked.total(),
            sum(n for pair, n in linked.items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in linked.items()),
            hashlib.sha256(written.encode()).hexdigest() if text else "",
        ))
    return rows


def test_scores_equal_a_plain_walk(spark, aligner, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 900)
    rows = [(k if k != 4 else None, text, "x") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, chunk string").repartition(3)
    aligned = token_alignment.align_tokens(
        docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "aligned")
    )
    assert aligned.select("chunk").distinct().count() > 3
    got = {r[0]: tuple(r)[1:] for r in token_alignment.score_links(aligned).collect()}
    want = expected(aligner, TEXTS)
    assert [got[k if k != 4 else None] for k in range(len(TEXTS))] == want
    assert want[0] == want[1] == want[8] == (0, 0, 0, 0, 0, 0, "") and min(w[2] for w in want[9:]) > 0


def test_links_listed_in_blocks_are_the_same(aligner, monkeypatch):
    texts = [text or "" for text in TEXTS]
    whole = aligner.align(texts)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 50)
    parts = aligner.align(texts)
    for name in ("text", "pair", "times"):
        assert getattr(whole, name).tolist() == getattr(parts, name).tolist()


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(docs, *files, str(tmp_path / "aligned"))
    assert token_alignment.score_links(aligned).count() == 0
