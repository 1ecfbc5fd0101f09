"""Readers for tables that land as JSON payloads or CSV files instead of parquet.

Accounting systems hand over the ledger, live backlog and contract schedule as
JSON record payloads, the plan history as a CSV with one column per horizon, and
each economic indicator as its own CSV file. Each reader applies the declared
schema at scan time (no inference pass over the files) and returns the same
typed columns as :func:`ledgercast.sources.tables.read_table`, so every job runs
unchanged on any of the formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgercast.sources.tables import SCHEMAS, conform

HORIZONS = 15


def read_json_records(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """Rows of table ``name`` from JSON files under ``path``.

    With ``multi_line`` each file is one JSON document (an array of records, as an
    export payload arrives); otherwise one record per line. Timestamps and dates are
    parsed as ISO text.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).option("multiLine", multi_line).option("mode", "PERMISSIVE").json(path)
    return conform(df, schema, name)


def snapshot_csv_schema() -> T.StructType:
    """Plan history CSV: the snapshot keys, then one column per horizon named 1..15."""
    keys = [f for f in SCHEMAS["plan_snapshots"].fields if f.name != "plan"]
    return T.StructType(keys + [T.StructField(str(h), T.DoubleType()) for h in range(1, HORIZONS + 1)])


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Plan snapshots from a history CSV with a header.

    Index columns that spreadsheet tools add (``Unnamed: 0`` and the like, or an
    empty header) are dropped; the fifteen horizon columns become the ``plan`` array.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    keep = [c for c in raw.columns if c.strip() and not c.lower().startswith("unnamed")]
    raw = raw.select(*keep)
    schema = snapshot_csv_schema()
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    plan = F.array(*[F.col(str(h)) for h in range(1, HORIZONS + 1)])
    return conform(typed.withColumn("plan", plan), SCHEMAS["plan_snapshots"], "plan_snapshots")


def read_indicator_csv(spark: SparkSession, path: str, series_names: dict[str, str] | None = None) -> DataFrame:
    """Published indicator observations from one CSV file per series.

    Each file holds a date column and a value column (header names vary); the series
    is named by the file name without extension, mapped through ``series_names``
    (for example a publisher's series code to ``CPI``). Values stay text: the
    indicator parser cleans dates and numbers.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    date_col, value_col = raw.columns[0], raw.columns[1]
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    if series_names:
        mapping = F.create_map(*[F.lit(x) for kv in series_names.items() for x in kv])
        stem = F.coalesce(F.try_element_at(mapping, stem), stem)
    out = raw.select(
        stem.alias("indicator"), F.col(date_col).alias("observed"), F.col(value_col).alias("value")
    ).filter(F.col("observed").isNotNull() & F.col("value").isNotNull())
    return conform(out, SCHEMAS["indicator_obs"], "indicator_obs")
