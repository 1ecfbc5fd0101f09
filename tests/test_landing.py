"""Loading landed files: unreadable records are set aside, and a rerun replaces the tables."""

from __future__ import annotations

import json
import os

import pytest

from ledgercast.plans.nightly import read_published
from ledgercast.sources import landing
from ledgercast.sources.landing import load_landed_files


def put(folder, path, text):
    os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
    with open(os.path.join(folder, path), "w") as out:
        out.write(text)


def test_files_become_tables(spark, scratch_dir):
    landed, out = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "loaded")
    # made-up exports; the texts where numbers belong are broken on purpose
    ledger = [{"firm_id": 1, "month": "2025-01", "revenue": 5.5, "other": 1}, {"firm_id": 1, "month": "2025-01-01T00:00:00"},
              {"firm_id": 1, "month": "2025-02", "revenue": "a lot"}, {"firm_id": 2, "month": "soon", "revenue": 2}]
    put(landed, "ledger/a.json", json.dumps(ledger))
    put(landed, "schedule/a.json", json.dumps([{"seq": 1, "firm_id": 1, "month": "2025-03-01", "scheduled_revenue": 7}] * 2))
    put(landed, "live_backlog/a.json", json.dumps([{"line_id": 1, "firm_id": 1, "backlog": -3, "as_of": "2025-01-31"}]))
    horizons = ",".join(str(h) for h in range(1, 16))
    put(landed, "plans/kind=revenue/a.csv", f'Unnamed: 0,firm_id,label,month,year,written_at,{horizons}\n'
        f'0,1,"1, 2025",1,2025,2025-02-01 00:00:00,10,,2.5{"," * 12}\n1,1,"2, 2025",2,2025,,x{"," * 14}\n')
    put(landed, "indicators/indicator=GDP/a.csv", 'observed,value\n"March 1, 2019",$21.384 trillion\n03/14/2019,n/a\n,1\n')

    def load():
        return {(r["feed"], r["series"], str(r["month"])): tuple(r)[3:] for r in load_landed_files(spark, landed, out).collect()}

    assert load() == load() == {
        ("ledger", "1", "2025-01-01"): (2, 5.5, 1), ("ledger", "2", "None"): (1, 2.0, 0),
        ("schedule", "1", "2025-03-01"): (2, 14.0, 0), ("live_backlog", "1", "2025-01-01"): (1, -3.0, 0),
        ("revenue_plan", "1", "2025-01-01"): (1, 12.5, 0),
        ("indicators", "GDP", "2019-03-01"): (2, 21.384, 1), ("indicators", "GDP", "None"): (1, 1.0, 0),
    }
    assert read_published(spark, f"{out}/tables", "schedule").count() == 2
    assert "a lot" in read_published(spark, f"{out}/quarantine", "ledger").first()["record"]
    assert read_published(spark, f"{out}/quarantine", "plans").count() == 1


def test_numbers_are_read_without_opening_the_file_again(spark, scratch_dir, monkeypatch):
    landed, seen = os.path.join(scratch_dir, "landed"), []
    for feed in landing.RECORD_FEEDS:
        put(landed, f"{feed}/a.json", "[]")
    put(landed, "plans/kind=revenue/a.csv", ",".join(["firm_id", "label", "month", "year", "written_at", *map(str, range(1, 16))]))
    put(landed, "indicators/indicator=GDP/a.csv", "observed,value")
    publish = landing.publish
    monkeypatch.setattr(landing, "publish", lambda *args: seen.append(spark.conf.get(landing.EXACT_DIGITS)) or publish(*args))
    before = spark.conf.get(landing.EXACT_DIGITS)
    load_landed_files(spark, landed, os.path.join(scratch_dir, "loaded"))
    assert seen == ["false", "false"] and spark.conf.get(landing.EXACT_DIGITS) == before


HORIZONS = ",".join(str(h) for h in range(1, 16))


@pytest.fixture()
def small_feeds(scratch_dir):
    """A folder with one made-up record per feed."""
    landed = os.path.join(scratch_dir, "landed")
    put(landed, "ledger/a.json", '[{"firm_id": 1, "month": "2025-01", "revenue": 5}]')
    put(landed, "schedule/a.json", '[{"seq": 1, "firm_id": 1, "month": "2025-03-01", "scheduled_revenue": 7}]')
    put(landed, "live_backlog/a.json", '[{"line_id": 1, "firm_id": 1, "backlog": 3, "as_of": "2025-01-31"}]')
    put(landed, "plans/kind=revenue/a.csv", f"firm_id,label,month,year,written_at,{HORIZONS}\n1,x,1,2025,,10{',' * 14}\n")
    put(landed, "indicators/indicator=GDP/a.csv", "observed,value\n2019-03-14,2\n")
    return landed


def test_files_are_read_again_only_for_unreadable_records(spark, small_feeds, scratch_dir, monkeypatch):
    put(small_feeds, "ledger/b.json", '[{"firm_id": 1, "month": "2025-02", "revenue": "a lot"}]')  # broken on purpose
    published, publish = [], landing.publish
    monkeypatch.setattr(landing, "publish", lambda reports, *args: published.append(reports) or publish(reports, *args))
    arrived = load_landed_files(spark, small_feeds, os.path.join(scratch_dir, "loaded"))
    plans = {feed: df._jdf.queryExecution().optimizedPlan().toString() for feed, df in published[1].items()}
    assert [feed for feed, plan in plans.items() if "Relation [" in plan] == ["ledger"]
    # and of the tables only the new run
    assert arrived._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 5
    assert arrived.count() == 5


def test_a_feed_without_records_keeps_its_last_run(spark, small_feeds, scratch_dir):
    out = os.path.join(scratch_dir, "loaded")
    before = sorted(load_landed_files(spark, small_feeds, out).collect())
    put(small_feeds, "ledger/a.json", "[]")
    assert sorted(load_landed_files(spark, small_feeds, out).collect()) == before
    assert read_published(spark, f"{out}/quarantine", "ledger").count() == 0
