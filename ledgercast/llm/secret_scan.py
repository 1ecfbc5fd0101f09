"""Secret scans over every version of every text, each content scanned once per rule version.

A blob is a distinct content, addressed by the SHA-256 of its text. A ledger folder remembers which
blobs were scanned with which version of the rules and what was found. A run addresses all given
texts, scans only blobs that the ledger does not have for the current rules, appends them, and
joins the findings back to every row that holds the blob. A run that fails before its append leaves
the ledger as it was; two rows for one blob and rule version count once.

Spans are character positions (code points), end exclusive. Null texts are empty and hold no
secrets. Rows with equal texts share one blob; rows with a null id are scanned like others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.documents import read_documents, whole_text
from ledgercast.session import run_folder

#: Kind, pattern, group whose length counts, least length, pattern of the texts worth a closer look.
#: The order breaks ties between spans.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
     r"(?i:password|passwd|secret|token|api_?key)"),
    ("access", r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]{14}"),
    ("hex", r"[0-9a-f]+", 0, 16, r"[0-9a-f]{16}"),
)
RULES_VERSION = "1"
_FINDING = "struct<start:int,rank:int,kind:string,end:int>"


def _spans(text: Column, rank: int) -> Column:
    """Spans of one rule's matches: what lies between the matches gives their positions."""
    kind, pattern, group, least, hint = RULES[rank]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(matches, F.length)
    counted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else lengths
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(gaps, lengths, counted).cast("array<struct<gap:int,length:int,counted:int>>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FINDING}>").alias("found"))

    def step(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + F.coalesce(match["length"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = F.when(match["counted"] >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    spans = F.aggregate(steps, start, step, lambda done: done["found"])
    return F.when(text.rlike(hint), spans).otherwise(F.array().cast(f"array<{_FINDING}>"))


def secret_spans(text: Column) -> Column:
    """All secrets of a text that is never null, by start and then by the order of the rules."""
    return F.array_sort(F.concat(*[_spans(text, rank) for rank in range(len(RULES))]))


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier runs have scanned; empty before the first run."""
    schema = f"blob binary, findings array<{_FINDING}>, rules string"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).selectExpr("CAST(NULL AS binary) blob", "NULL findings", "'' rules")


def scan_versions(versions: DataFrame, row_id: str, text: str, ledger: str) -> DataFrame:
    """``row_id`` and ``findings`` of every row of ``versions``; scans only blobs new to ``ledger``."""
    spark = versions.sparkSession
    body = whole_text(text)
    blob = F.unhex(F.sha2(body, 256)).alias("blob")
    addressed = versions.select(F.col(row_id).alias("id"), blob)
    seen = _ledger(spark, ledger).where(F.col("rules") == RULES_VERSION).select("blob").distinct()
    # addresses decide what is new; then only one row of each new blob brings its text
    row = F.xxhash64(F.col(row_id)).alias("row")
    chosen = versions.select(blob, row).join(seen, "blob", "left_anti").groupBy("blob").agg(F.min("row").alias("row"))
    unseen = versions.select(blob, row, body.alias("text")).join(chosen, ["blob", "row"]).dropDuplicates(["blob", "row"])
    unseen.select(
        "blob", secret_spans(F.col("text")).alias("findings"), F.lit(RULES_VERSION).alias("rules")
    ).write.mode("append").parquet(ledger)

    scanned = _ledger(spark, ledger).where((F.col("rules") == RULES_VERSION) & (F.size("findings") > 0))
    found = addressed.join(scanned.dropDuplicates(["blob"]).select("blob", "findings"), "blob", "left")
    return found.select(
        F.col("id").alias(row_id), F.coalesce("findings", F.array().cast(f"array<{_FINDING}>")).alias("findings")
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, scanned into a new ledger."""
    docs = read_documents(spark, root).select("doc_id", "text")
    found = scan_versions(docs, "doc_id", "text", run_folder(spark, "secret_ledger"))
    listed = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id", *[_count(kind) for kind, *_ in RULES],
        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"),
    )
