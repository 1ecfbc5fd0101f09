"""Idempotent micro-batch merges into month-partitioned parquet tables.

A stream's ``foreachBatch`` handler reads the partitions a batch touches,
combines them with the batch, materializes the result in the checkpoint folder
and overwrites exactly those partitions. Replaying a batch after a failure reads
what the earlier attempt may already have written and produces the same
partitions again, so restarts neither lose nor double count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgercast.session import cut_lineage


def landed_files(root: str, name: str) -> str:
    """Glob matching a table landed under ``root`` as one file or as a folder of part files."""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> None:
    """Create an empty partitioned table at ``path`` unless one is already there."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, partition: str, values: list) -> DataFrame:
    """Rows of the table at ``path`` in the given partitions (pruned at the file listing)."""
    df = spark.read.schema(schema).parquet(path)
    if not values:
        return df.limit(0)
    return df.filter(F.col(partition).isin(values))


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions present in ``df``; other partitions stay as they are.

    ``df`` is materialized first, because it is usually derived from the very
    partitions it replaces.
    """
    stable = cut_lineage(df)
    (
        stable.hint("rebalance", F.col(partition))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a month column in one micro-batch.

    They are months of the calendar, so the list is bounded no matter how large
    the batch is.
    """
    return [r[0] for r in df.select(column).distinct().collect()]
