"""Publishing writes a new run per call and readers see the newest one."""

from __future__ import annotations

import os

import pandas as pd

from ledgercast.plans import nightly, revenue
from ledgercast.session import cut_lineage
from ledgercast.sources.ledger import anchors, read_current_ledger
from ledgercast.sources.schedule import planning_totals, read_schedule
from ledgercast.sources.tables import read_table


def test_newest_run_replaces_previous_for_readers(spark, scratch_dir):
    out = os.path.join(scratch_dir, "published")
    first = {"a": spark.createDataFrame([(1, 1.0), (2, 2.0)], "k long, v double"),
             "b": spark.createDataFrame([(1, "x")], "k long, s string")}
    rows = {r.report: r.rows for r in nightly.publish(first, out, run_id="20260101T000000-aaaa").collect()}
    assert rows == {"a": 2, "b": 1}
    second = {"a": spark.createDataFrame([(3, 3.0)], "k long, v double"),
              "b": spark.createDataFrame([(2, "y"), (3, "z")], "k long, s string")}
    nightly.publish(second, out, run_id="20260102T000000-bbbb", parallel=2)
    assert [tuple(r) for r in nightly.read_published(spark, out, "a").collect()] == [(3, 3.0)]
    assert sorted(tuple(r) for r in nightly.read_published(spark, out, "b").collect()) == [(2, "y"), (3, "z")]
    # the earlier run stays on disk until someone prunes it
    assert os.path.isdir(os.path.join(out, "a", "run=20260101T000000-aaaa"))


def test_reports_from_schedule_totals_equal_those_from_the_schedule(spark, odd):
    current = cut_lineage(read_current_ledger(spark, odd))
    forecast, anchor, schedule = revenue.seasonal_revenue_forecast(current), anchors(current), read_schedule(spark, odd)
    firms, ratios = read_table(spark, odd, "firms"), read_table(spark, odd, "staff_ratios")

    def reports(rows):
        bonded = revenue.bonded_revenue_split(forecast, rows)
        return [
            revenue.segment_revenue_split(forecast, rows), bonded, revenue.bonding_capacity(bonded, rows, anchor, firms),
            revenue.staffing_demand(rows, anchor, ratios),
        ]

    for whole, reduced in zip(reports(schedule), reports(cut_lineage(planning_totals(schedule)))):
        key = [c for c in ("firm_id", "month", "segment_code", "bonded", "role") if c in whole.columns]
        a, b = (x.toPandas().sort_values(key).reset_index(drop=True) for x in (whole, reduced))
        assert len(a) > 0
        pd.testing.assert_frame_equal(a, b)


def test_joint_run_reads_the_books_once_for_all_reports(spark, odd, monkeypatch):
    given, published = [], {}
    for name in ("revenue_reports", "profit_reports"):
        monkeypatch.setattr(nightly, name, lambda spark, root, *shared, name=name: given.append(shared) or {name: shared[0]})
    monkeypatch.setattr(nightly, "publish", lambda reports, out, run_id: published.update(reports))
    nightly.publish_reports_job(spark, odd)
    assert published.keys() == {"revenue_reports", "profit_reports"}
    assert len(given[0]) == 2 and all(a is b for a, b in zip(*given))
