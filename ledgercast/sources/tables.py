"""Declared schemas of the landed tables and a validating reader.

Every job reads its inputs through :func:`read_table`, which checks that the
landed files carry the declared columns with compatible types, casts them to
the declared types and selects only the declared columns, so that later column
pruning reaches the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgercast.session import table_path

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "firms": _schema(
        ("firm_id", _L), ("firm_name", _S), ("region", _S),
        ("bonding_ceiling", _D), ("opened", T.DateType()),
    ),
    "firm_ledger": _schema(
        ("firm_id", _L), ("month", _S), ("revenue", _D), ("new_work", _D), ("backlog", _D),
        ("backlog_margin", _D), ("profit", _D), ("total_profit", _D), ("profit_backlog", _D),
        ("new_work_profit", _D), ("new_work_profit_avg", _D), ("const_12m", _D),
        ("revenue_budget", _D), ("profit_budget", _D), ("loaded_at", T.TimestampType()),
    ),
    "contract_schedule": _schema(
        ("seq", _L), ("firm_id", _L), ("contract", _S), ("description", _S),
        ("month", T.DateType()), ("segment", _S), ("bonded", T.BooleanType()),
        ("amount", _D), ("probability", _D), ("scheduled_revenue", _D), ("backlog", _D),
    ),
    "live_backlog": _schema(
        ("line_id", _L), ("firm_id", _L), ("sort", _I), ("backlog", _D), ("as_of", T.DateType()),
    ),
    "plan_snapshots": _schema(
        ("firm_id", _L), ("kind", _S), ("label", _S), ("month", _I), ("year", _I),
        ("plan", T.ArrayType(_D, True)), ("written_at", T.TimestampType()),
    ),
    "plan_archive": _schema(
        ("firm_id", _L), ("kind", _S), ("label", _S), ("exported_on", T.DateType()),
        *[(f"m{horizon}", _S) for horizon in range(1, 16)],
    ),
    "workbook_cells": _schema(
        ("firm_id", _L), ("sheet", _S), ("row_no", _I), ("col_no", _I),
        ("text", _S), ("number", _D), ("date", T.DateType()),
    ),
    "indicator_obs": _schema(("indicator", _S), ("observed", _S), ("value", _S)),
    "price_index_grid": _schema(
        ("year", _L), ("jan", _S), ("feb", _S), ("mar", _S), ("apr", _S), ("may", _S),
        ("june", _S), ("july", _S), ("aug", _S), ("sep", _S), ("oct", _S), ("nov", _S),
        ("dec", _S), ("avg", _S), ("dec_dec", _S), ("avg_avg", _S),
    ),
    "staff_ratios": _schema(("segment", _S), ("role", _S), ("ratio", _D)),
}

# Landed columns that may arrive as a wider or narrower kind of the declared type.
_COMPATIBLE = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.LongType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.DecimalType, T.LongType, T.IntegerType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
    T.DateType: (T.DateType, T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or carries an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and return it cast to the declared types."""
    landed = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        got = landed.get(field.name.lower())
        if got is None:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        ok = _COMPATIBLE.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(got.dataType, ok) and got.dataType != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: expected {field.dataType.simpleString()}, "
                f"got {got.dataType.simpleString()}"
            )
        col = F.col(got.name)
        if got.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed parquet table ``name`` under ``root`` and validate it."""
    df = spark.read.parquet(table_path(root, name))
    return conform(df, SCHEMAS[name], name)
