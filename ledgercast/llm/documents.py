"""Reading the text tables, and small helpers that several text jobs share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.session import table_path


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(root, "documents"))


def whole_text(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front where ``df`` has a column of that name (in any case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, read once here and shipped to the tasks with the function.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def small_batches(spark: SparkSession, size: str = "8m") -> None:
    """Lets this session's tasks pass texts to Python in batches of at most ``size``.

    Several jobs in a row share their Python workers, which keep the memory of the largest batch.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def sliced(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """The same column in small pieces, so that what a function makes of long texts stays small."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch.iloc[k:k + rows]
