"""The corpus pipeline on sample documents and on made-up rows with odd values and clashing columns."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from ledgercast.llm.documents import read_documents

SENTENCE = "It is the story of a man and of the sea that he knew well, number"


def test_every_stage_keeps_the_columns_and_takes_effect(spark, sf001):
    docs = read_documents(spark, sf001)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema.names == docs.schema.names
        before, after = ({r["doc_id"]: r["text"] for r in d.select("doc_id", "text").collect()} for d in (docs, kept))
        assert after.keys() <= before.keys() and 0 < len(after) and after != before, name
        docs = kept.sparkSession.createDataFrame(kept.toPandas(), kept.schema)


def test_stages_take_columns_of_any_name_and_odd_rows(spark, sf001):
    shared = "This line stands in more than one document"
    texts = [f"{SENTENCE} one.\n{shared}", f"{shared}\n{SENTENCE} two.", shared, None, "", " ".join(f"{SENTENCE} {k}." for k in range(9_000))]
    names = ["lines", "lost", "lost_id", "id", "h", "hits", "s", "n", "component_id", "coded"]
    rows = [(k, text, "en", None, len(text or ""), *["x"] * len(names)) for k, text in enumerate(texts)]
    schema = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *[f"{n} string" for n in names]])
    docs = spark.createDataFrame(rows, schema)
    stages = dict(corpus_pipeline.STAGES)
    got = {r["doc_id"]: r for r in stages["line_dedup"](spark, docs, sf001).collect()}
    assert got.keys() == {0, 1, 3, 4, 5} and got[1]["text"] == f"{SENTENCE} two." and got[0]["lines"] == got[1]["lost"] == "x"
    assert got[1]["n_chars"] == len(got[1]["text"])
    for name in ("quality", "near_copies", "decontamination"):
        kept = stages[name](spark, docs, sf001)
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} >= {0, 5}
        assert stages[name](spark, docs.where("false"), sf001).count() == 0
    assert stages["line_dedup"](spark, docs.where("false"), sf001).count() == 0
    digests = {r["doc_id"]: r["decoded_sha256"] for r in stages["encoding"](spark, docs, sf001).collect()}
    assert digests == {k: hashlib.sha256((text or "").encode()).hexdigest() for k, text in enumerate(texts)}
