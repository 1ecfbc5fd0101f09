"""Filter audits on small made-up documents, against applying the filters one after the other."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from ledgercast.llm import filter_audit
from ledgercast.llm.documents import read_documents
from ledgercast.session import table_path

FAILS = {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copy"}


def expected(docs: list[tuple], labels: dict[int, tuple[bool, bool]]) -> dict[tuple, tuple]:
    """Applies the filters to (doc_id, text, source) rows in every order."""
    first: dict[str, int] = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts: dict[str, list] = {}
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        parts.setdefault(source or "", []).append(({k for k, v in failed.items() if v}, *labels.get(doc_id, (False, False))))
    rows = {}
    for part, members in parts.items():
        shapley = dict.fromkeys(FAILS, 0)
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                shapley[letter] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in m[0] for m in members) - len(gone),
                    sum(m[0] == {letter} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone),
                )
        for (p, order, step), row in rows.items():
            if p == part:
                rows[p, order, step] = (*row, shapley[order[step - 1]])
    return rows


def audited(docs, labels) -> dict[tuple, tuple]:
    marked = filter_audit.mark_failures(docs, labels)
    rows = filter_audit.filter_interactions(marked, "source", FAILS, ["good", "toxic"]).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_audit_equals_applying_the_filters(spark, request, tables):
    root = request.getfixturevalue(tables)
    docs, labels = read_documents(spark, root), spark.read.parquet(table_path(root, "labels"))
    known: dict[int, tuple[bool, bool]] = {}
    for r in labels.collect():
        good, toxic = known.get(r["doc_id"], (False, False))
        known[r["doc_id"]] = good or r["quality"] == 1, toxic or r["toxic"] == 1
    assert audited(docs, labels) == expected(docs.select("doc_id", "text", "source").collect(), known)


def test_audit_of_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(90_000))
    docs = [(3, "same", None), (1, "same", ""), (1, "same", "s"), (7, None, "s"), (6, "", "s"), (2, long, "s"), (4, "É ÉA\x85$", "s")]
    table = spark.createDataFrame([(*d, "x", "x") for d in docs], "doc_id int, text string, source string, digest string, copy string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    assert audited(table, labels) == expected(docs, {1: (True, True)})
    assert audited(table.where("false"), labels) == {}
    unnamed = spark.createDataFrame([(None, "same", "s"), (9, "same", "s"), (None, "other", "s")], "doc_id int, text string, source string")
    assert [r["doc_id"] for r in filter_audit.mark_failures(unnamed, labels).where("copy").collect()] == [None]
