"""Loads the night's landed files into typed tables and reports what arrived.

Each feed has a folder of its own: ``ledger``, ``schedule`` and ``live_backlog`` hold JSON arrays of records,
``plans`` one CSV per kind (``kind=revenue``, ``kind=profit``) and ``indicators`` one CSV per series
(``indicator=CPI`` and so on). Columns that a table does not name are ignored.

Every load writes a new run of each table and of its quarantine; readers take the newest run. So a rerun replaces
what the tables hold and adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgercast.functions.columns import clean_number, month_from_text, parse_published_date
from ledgercast.plans.nightly import new_run_id, publish, read_published
from ledgercast.session import with_setting
from ledgercast.sources.landed import HORIZONS, snapshot_csv_schema
from ledgercast.sources.tables import SCHEMAS

#: Folder of each JSON feed and the table whose records it holds.
RECORD_FEEDS = {"ledger": "firm_ledger", "schedule": "contract_schedule", "live_backlog": "live_backlog"}
UNREADABLE = "_unreadable"
#: When on, Spark opens a JSON file again for every number that is read as text, to copy its digits.
EXACT_DIGITS = "spark.sql.json.enableExactStringParsing"


@dataclass
class Landed:
    """A feed's typed rows, and the records that cannot be read: what is readable of them, and the whole ``record``.

    Once ``rows`` are written, ``seen`` tells how many records were ``readable`` and ``unreadable``.
    """

    rows: DataFrame
    quarantine: DataFrame
    seen: Observation


def typed(raw: DataFrame, schema: T.StructType) -> Landed:
    """Text columns cast to ``schema``. A record with a value of another type is unreadable, the others are not.

    ``raw`` may have a column ``UNREADABLE`` with the text of what is no record at all.
    """
    names = [f"`{f.name}`" for f in schema.fields]
    values = [F.col(name).try_cast(f.dataType).alias(f.name) for name, f in zip(names, schema.fields)]
    wrong = F.lit(False)
    for name, value in zip(names, values):
        wrong = wrong | (F.col(name).isNotNull() & value.isNull())
    broken = F.when(wrong, F.to_json(F.struct(*names)))
    if UNREADABLE in raw.columns:
        broken = F.coalesce(UNREADABLE, broken)
    read, seen = raw.select(*values, broken.alias("record")), Observation()
    counted = read.observe(seen, F.count_if(F.col("record").isNull()).alias("readable"), F.count("record").alias("unreadable"))
    return Landed(counted.where("record IS NULL").drop("record"), read.where("record IS NOT NULL"), seen)


def read_records(spark: SparkSession, path: str, table: str) -> Landed:
    """Records of ``table`` from JSON files, each of which holds one array.

    Values are read as text first: one wrong value would otherwise spoil its whole file.
    """
    texts = T.StructType([T.StructField(name, T.StringType()) for name in (*SCHEMAS[table].fieldNames(), UNREADABLE)])
    raw = spark.read.schema(texts).option("multiLine", True).option("columnNameOfCorruptRecord", UNREADABLE).json(path)
    return typed(raw, SCHEMAS[table])


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> Landed:
    """Rows of CSV files with a header."""
    return typed(spark.read.option("header", True).option("inferSchema", False).csv(path), schema)


def read_landed(spark: SparkSession, folder: str) -> dict[str, Landed]:
    """Every feed under ``folder``."""
    feeds = {feed: read_records(spark, f"{folder}/{feed}", table) for feed, table in RECORD_FEEDS.items()}
    plans = read_typed_csv(spark, f"{folder}/plans", snapshot_csv_schema())
    horizons = [F.col(f"`{h}`") for h in range(1, HORIZONS + 1)]
    feeds["plans"] = Landed(
        plans.rows.select(*[c for c in SCHEMAS["plan_snapshots"].fieldNames() if c != "plan"], F.array(*horizons).alias("plan")),
        plans.quarantine,
        plans.seen,
    )
    feeds["indicators"] = read_typed_csv(spark, f"{folder}/indicators", SCHEMAS["indicator_obs"])
    return feeds


def _closing_month() -> Column:
    return F.when(F.col("month").between(1, 12), F.make_date("year", "month", F.lit(1)))


def arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed, series and month: records, the total of their main figure, and records without one."""
    firm = F.col("firm_id").cast("string")
    plan = F.filter("plan", lambda x: x.isNotNull())
    planned = F.when(F.size(plan) > 0, F.aggregate(plan, F.lit(0.0), lambda total, x: total + x))
    figures = {
        "ledger": (F.lit("ledger"), firm, month_from_text("month"), F.col("revenue")),
        "schedule": (F.lit("schedule"), firm, F.trunc("month", "month"), F.col("scheduled_revenue")),
        "live_backlog": (F.lit("live_backlog"), firm, F.trunc("as_of", "month"), F.col("backlog")),
        "plans": (F.concat("kind", F.lit("_plan")), firm, _closing_month(), planned),
        "indicators": (
            F.lit("indicators"), F.col("indicator"), F.trunc(parse_published_date("observed"), "month"), clean_number("value"),
        ),
    }
    out = None
    for feed, columns in figures.items():
        rows = tables[feed].select(*[c.alias(name) for c, name in zip(columns, ("feed", "series", "month", "figure"))])
        counted = rows.groupBy("feed", "series", "month").agg(
            F.count("*").alias("rows"), F.sum("figure").alias("total"), F.count_if(F.col("figure").isNull()).alias("missing")
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def load_landed_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Writes one typed table and one quarantine per feed under ``out``, and returns what arrived.

    The files of a feed are read a second time only if some of its records are unreadable.
    """
    feeds, run = read_landed(spark, folder), new_run_id()
    with with_setting(spark, EXACT_DIGITS, "false"):
        publish({feed: landed.rows for feed, landed in feeds.items()}, f"{out}/tables", run)
        seen = {feed: landed.seen.get for feed, landed in feeds.items()}
        broken = {
            feed: landed.quarantine if seen[feed]["unreadable"] else landed.quarantine.where("false")
            for feed, landed in feeds.items()
        }
        publish(broken, f"{out}/quarantine", run)
    # a run without rows does not replace the one before it
    return arrivals({
        feed: read_published(spark, f"{out}/tables", feed, run if seen[feed]["readable"] else None) for feed in feeds
    })
