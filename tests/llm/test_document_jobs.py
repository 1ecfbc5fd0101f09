"""Every document job over whole tables of made-up rows, against plain brute force, and over empty tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from ledgercast.llm import (
    byte_bpe, decontaminate, filter_audit, jaccard_join, line_dedup, line_quality, main_text, near_vectors, secret_scan,
    sharding, token_alignment, token_counts, warc,
)
from ledgercast.llm.documents import tokenizer_file

DRAW = random.Random(8)
WORDS = "alpha Beta gamma's épée 12 42nd naïve zeta-eta -- über ok. the of and".split()


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def prose(n: int) -> str:
    return "".join(DRAW.choice(WORDS) + DRAW.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Nulls, blanks, copies, near copies, shared lines and passages, long texts, invented credentials."""
    base = " ".join(f"word{k}" for k in range(60))
    secrets = "é api_key: 'abcdefghijkl' PASSWORD=short AKIA" + "Q" * 16 + " " + "0f" * 9 + " token==x1234567890123 "
    texts = [None, "", " \n\t ", "one", "ONE ", base, base, base.replace("word30", "other"), base + " tail", secrets, secrets * 3]
    texts += [prose(DRAW.randint(1, 90)) for _ in range(40)]
    texts += [f"{prose(6)}\nA line that many documents share\n{prose(5)}" for _ in range(12)]
    texts += [prose(20_000), "x" * 70_000, "日本語のテキスト" * 900, "secret=" + "k" * 30 + "\n" * 500, texts[15], texts[15]]
    return texts


TEXTS = dict(enumerate(made_up_texts(), start=1))
ITEMS = {1: "Word5, word6 WORD7 word8 word9 word10 word11 word12 word13 word14 word15", 2: "one", 3: None, 4: "!", 10: "naïve 42nd"}
#: Columns that no job asked for, some with names that jobs might use themselves.
EXTRA = ["id", "lost", "lines", "shard", "n", "a", "blob", "findings", "score", "value", "group", "size"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("made_up"))
    rows = [(k, t, "en", DRAW.choice(["web", None, "book"]), len(t or ""), *["x"] * len(EXTRA)) for k, t in TEXTS.items()]
    extra = "".join(f", `{name}` string" for name in EXTRA)
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long{extra}")
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(k, k % 3 and 1, int(k % 11 == 0)) for k in TEXTS if k % 2] + [(10**6, 1, 1), (8, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def result(frame, key="doc_id"):
    rows = frame.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def texts():
    return {k: t or "" for k, t in TEXTS.items()}


def components(links: list[tuple[int, int]], ids) -> dict[int, int]:
    least = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_shards_keep_their_law(spark, root):
    got = result(sharding.shard_documents(spark, root))
    slots, totals = defaultdict(list), Counter()
    for k, t in texts().items():
        row, size = got[k], len(t.encode()) + 1
        assert (row["size"], row["text_crc32"]) == (size, zlib.crc32(t.encode())) and 0 <= row["shard"] < 8
        slots[row["shard"]].append(row["slot"])
        totals[row["shard"]] += size
    assert got.keys() == TEXTS.keys() and {row["law"] for row in got.values()} == {"bytes"}
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_token_counts(spark, root):
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    got = result(token_counts.count_document_tokens(spark, root))
    for k, t in texts().items():
        n = len(tokenizer.encode(t, add_special_tokens=False).ids)
        assert tuple(got[k])[1:4] == (len(t.encode()), n, n > 2048)


def test_byte_bpe(spark, root):
    encoding: tiktoken.Encoding = byte_bpe.load_encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    got = result(byte_bpe.encode_all_documents(spark, root))
    for k, t in texts().items():
        ids = encoding.encode_ordinary(t)
        assert tuple(got[k])[1:4] == (len(ids), sha(np.array(ids, dtype="<u4").tobytes()), sha(t))


def test_benchmark_passages(spark, root):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item, text in ITEMS.items():
        found = words(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[k:k + 10])].add(str(item))
    got = result(decontaminate.find_benchmark_passages(spark, root))
    for k, text in TEXTS.items():
        found, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if own := windows.get(tuple(found[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= own
        want = (len(found), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
        assert tuple(got[k])[1:6] == want


def test_similar_documents(spark, root):
    sets = {}
    for k, t in texts().items():
        words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t)]
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and (both := len(sets[a] & sets[b])) and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both)
    ]
    least = components(links, sets)
    got = result(jaccard_join.group_similar_documents(spark, root))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == {k: (len(s), least[k]) for k, s in sets.items()}


def test_repeated_lines(spark, root):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\v\f\r"))

    holders = defaultdict(set)
    for k, t in texts().items():
        for line in t.split("\n"):
            holders[key(line)].add(k)
    got = result(line_dedup.dedup_document_lines(spark, root))
    for k, t in texts().items():
        lines = t.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or k == min(holders[key(x)])]
        assert tuple(got[k])[1:4] == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_secrets(spark, root):
    rules = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16),
    ]
    got = result(secret_scan.find_document_secrets(spark, root))
    for k, t in texts().items():
        found = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern, group, least) in enumerate(rules) for m in re.finditer(pattern, t) if len(m[group]) >= least
        ]
        spans = ",".join(span for *_, span in sorted(found))
        counts = [sum(rank == kind for _, kind, _ in found) for rank in range(3)]
        assert tuple(got[k])[1:6] == (*counts, sha(spans), spans)


def test_quality(spark, root):
    got = result(line_quality.score_document_quality(spark, root))
    assert got.keys() == TEXTS.keys()
    for k, row in got.items():
        assert row["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.3)


def test_vectors_close_to_the_limit(spark, tmp_path):
    draw = np.random.default_rng(2)
    first = draw.standard_normal((200, 48))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away = draw.standard_normal((200, 48))
    away -= (away * first).sum(axis=1, keepdims=True) * first
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = np.where(np.arange(200) % 2, 0.9502, 0.9498)[:, None]
    vectors = np.vstack([first, cosine * first + np.sqrt(1 - cosine**2) * away])
    rows = [(k, v) for k, v in enumerate(vectors.tolist())]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = result(near_vectors.find_near_vectors(spark, str(tmp_path)), "vec_id")
    linked = [got[k + 200]["component_id"] == k for k in range(200)]
    assert not any(linked[::2]) and sum(linked[1::2]) >= 99


def test_empty_tables(spark, root, tmp_path):
    schemas = {
        "embeddings": "vec_id long, embedding array<double>, label int", "pages": "page_id long, url string, html string",
    } | {name: spark.read.parquet(f"{root}/{name}.parquet").schema for name in ("documents", "benchmark", "labels")}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        sharding.shard_documents, near_vectors.find_near_vectors, token_counts.count_document_tokens,
        line_quality.score_document_quality, decontaminate.find_benchmark_passages, jaccard_join.group_similar_documents,
        byte_bpe.encode_all_documents, main_text.extract_page_texts, line_dedup.dedup_document_lines,
        secret_scan.find_document_secrets, filter_audit.audit_document_filters, warc.archive_pages,
        token_alignment.align_document_tokens, corpus_pipeline.run,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
