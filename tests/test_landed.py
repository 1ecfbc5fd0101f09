"""Landed JSON and CSV files read back into exactly the rows of the parquet tables."""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from ledgercast.sources import landed
from ledgercast.sources.tables import read_table


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _rows(df, order):
    pdf = df.toPandas().sort_values(order).reset_index(drop=True)
    return pdf.astype(object).where(pdf.notna(), None)


def test_json_lines_round_trip(spark, odd, scratch_dir):
    for name, order in (("firm_ledger", ["firm_id", "month", "loaded_at", "revenue"]),
                        ("contract_schedule", ["seq"]), ("live_backlog", ["line_id"])):
        want = read_table(spark, odd, name)
        path = os.path.join(scratch_dir, name)
        want.write.mode("overwrite").json(path)
        got = landed.read_json_records(spark, path, name, multi_line=False)
        assert _types(got) == _types(want)
        pd.testing.assert_frame_equal(_rows(got, order), _rows(want, order), check_dtype=False)


def test_json_payload_document(spark, scratch_dir):
    # Made-up payload: one document holding an array of two backlog lines, one with a null backlog.
    payload = [
        {"line_id": 1, "firm_id": 7, "sort": 1, "backlog": 1250.5, "as_of": "2026-09-30"},
        {"line_id": 2, "firm_id": 7, "sort": 2, "backlog": None, "as_of": "2026-09-30"},
    ]
    path = os.path.join(scratch_dir, "payload")
    os.makedirs(path)
    with open(os.path.join(path, "live_backlog.json"), "w") as f:
        json.dump(payload, f, indent=2)
    got = landed.read_json_records(spark, path, "live_backlog").orderBy("line_id").collect()
    assert [(r.line_id, r.sort, r.backlog, str(r.as_of)) for r in got] == [
        (1, 1, 1250.5, "2026-09-30"), (2, 2, None, "2026-09-30")
    ]


def test_snapshot_csv_round_trip(spark, odd, scratch_dir):
    want = read_table(spark, odd, "plan_snapshots")
    wide = want.select(
        F.monotonically_increasing_id().alias("Unnamed: 0"),
        *[c for c in want.columns if c != "plan"],
        *[F.col("plan")[h - 1].alias(str(h)) for h in range(1, 16)],
    )
    path = os.path.join(scratch_dir, "history")
    wide.write.mode("overwrite").option("header", True).csv(path)
    got = landed.read_snapshot_csv(spark, path)
    assert _types(got) == _types(want)
    order = ["firm_id", "kind", "year", "month", "written_at", "label"]
    g, w = _rows(got.withColumn("plan", F.to_json("plan")), order), _rows(want.withColumn("plan", F.to_json("plan")), order)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_indicator_csv_names_series_by_file(spark, odd, scratch_dir):
    obs = pd.read_parquet(os.path.join(odd, "indicator_obs.parquet"))
    path = os.path.join(scratch_dir, "indicators")
    os.makedirs(path)
    codes = {"GDP": "GDP", "PRIME": "DPRIME", "CPI": "CPIAUCSL"}
    for name, code in codes.items():
        part = obs[obs.indicator == name][["observed", "value"]].rename(columns={"observed": "DATE", "value": code})
        part.to_csv(os.path.join(path, f"{code}.csv"), index=False)
    got = landed.read_indicator_csv(spark, path, {v: k for k, v in codes.items()}).toPandas()
    want = obs[obs.observed.notna() & obs.value.notna() & (obs.value != "")]
    key = ["indicator", "observed", "value"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want[key].sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got.to_numpy() == want.to_numpy()).all()
