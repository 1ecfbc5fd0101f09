"""From raw documents to token ids: five stages, each of which reads what the stage before it kept.

The first four stages return documents with the columns of the ``documents`` table; the last one
returns a digest of every remaining document's token ids. ``run`` writes each stage's result as
Parquet under the shared checkpoint folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm import byte_bpe, decontaminate, jaccard_join, line_dedup, line_quality
from ledgercast.llm.documents import read_documents, small_batches, tokenizer_file, unused_name
from ledgercast.session import run_folder, table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    small_batches(spark)
    return line_quality.keep_good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that an earlier document holds go; a document left without any text goes too."""
    small_batches(spark)
    lines = unused_name(docs, "lines")
    kept = line_dedup.drop_repeated_lines(docs, result=lines)
    changed = F.col(f"{lines}.n_dropped") > 0
    texts = kept.withColumns({
        "text": F.when(changed, F.col(f"{lines}.kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.char_length(f"{lines}.kept").cast("long")).otherwise(F.col("n_chars")),
    })
    return texts.where(~changed | (F.trim("text") != "")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    small_batches(spark)
    return jaccard_join.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    small_batches(spark)
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what remains, checked by decoding them."""
    small_batches(spark)
    return byte_bpe.digest_round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    folder, docs = run_folder(spark, "corpus"), read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
