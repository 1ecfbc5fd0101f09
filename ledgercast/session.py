"""Spark session helpers shared by the jobs, the tests and the command line."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
HISTORY_KEY = "spark.ledgercast.history.dir"


def build_session(
    master: str | None = None,
    app_name: str = "ledgercast",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    AQE stays on so that shuffle partitions are coalesced and skewed joins are
    split at run time; the web UI is off because the jobs run unattended. The
    smallest coalesced partition is lowered from 1 MB to 256 KB: model tables
    (moments, folds, origins) are small in bytes but each row costs a solve in
    Python, so they should still spread over every core. Large shuffles are
    sized by the advisory partition size and are not affected.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their durable intermediate tables and stream checkpoints there, so
    the setting must point at storage every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_ledgercast_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def history_folder(spark: SparkSession, job: str) -> str:
    """Where a job keeps the table that it adds to on every run.

    That is a folder under the setting ``spark.ledgercast.history.dir``, which has to be on shared storage.
    Without the setting every run starts a new table.
    """
    root = spark.conf.get(HISTORY_KEY, None)
    return f"{root.rstrip('/')}/{job}" if root else run_folder(spark, job)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder so later stages need not replay its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Jobs that run inside have ``key`` set to ``value``; afterwards it is as before."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def table_path(root: str, name: str) -> str:
    """Path of a named parquet table under ``root``."""
    return os.path.join(root, f"{name}.parquet")
