"""Ledger versions and work in progress, on small made-up books with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ledgercast.plans.contracts import work_in_progress, work_in_progress_job
from ledgercast.plans.ledger_history import ledger_loads, ledger_version_history_job, ledger_versions
from ledgercast.reference_sql import reference_sql
from ledgercast.sources.ledger import RAW_COLUMNS
from ledgercast.sources.schedule import with_codes
from tests.compare import assert_same

RAW_SCHEMA = ", ".join(
    f"{c} {({'firm_id': 'long', 'month': 'string', 'loaded_at': 'timestamp'}).get(c, 'double')}" for c in RAW_COLUMNS
)


def load(month: str, day: int, **figures: float) -> tuple:
    values = {"firm_id": 1, "month": month, "loaded_at": datetime(2024, 3, day), **figures}
    return tuple(values.get(c) for c in RAW_COLUMNS)


def test_versions_of_restated_months(spark):
    raw = spark.createDataFrame([
        load("2024-01", 1, revenue=10.0),
        load("2024-01", 1, revenue=10.0),
        load("2024-01-31", 2, revenue=10.0),  # nothing changed
        load("2024-01", 3, revenue=10.0, const_12m=5.0),  # a figure that is not shown changed
        load("2024-01", 4, revenue=12.0, profit=1.0),
        load("2024-01", 5, revenue=13.0),  # two figures at one moment
        load("2024-01", 5, revenue=14.0),
        load("2024-02", 1),
        load("soon", 1, revenue=1.0),
    ], RAW_SCHEMA)
    loads = ledger_loads(raw)
    rows = ledger_versions(loads).orderBy("month", "version").collect()
    got = [(r.month.month, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current,
            r.revenue, r.revenue_change, r.profit_change) for r in rows]
    assert got == [
        (1, 1, 1, 3, False, 10.0, None, None),
        (1, 2, 3, 4, False, 10.0, 0.0, None),
        (1, 3, 4, None, True, 12.0, 2.0, None),
        (2, 1, 1, None, True, None, None, None),
    ]
    aside = sorted((r.reason, r.revenue) for r in loads.where("reason IS NOT NULL").collect())
    assert aside == [
        ("differing loads of one moment", 13.0), ("differing loads of one moment", 14.0), ("unparsable month", 1.0)
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,key", [
    ("ledger_version_history", ledger_version_history_job, ["firm_id", "month", "version"]),
    ("work_in_progress", work_in_progress_job, ["firm_id", "contract"]),
])
def test_matches_reference_sql(spark, request, folder, name, job, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), reference_sql(f"plans/{name}.sql"), root, key)


def test_progress_of_awarded_contracts(spark):
    months = [date(2024, m, 1) for m in range(1, 5)]
    schedule = spark.createDataFrame([
        (1, 1, "A", months[0], "Healthcare", True, 90.0, 50.0, 70.0),
        (2, 1, "A", months[0], "Healthcare", True, 100.0, 100.0, 30.0),  # replaces the row before
        (3, 1, "A", months[3], None, None, 100.0, None, 50.0),
        (4, 1, "B", months[3], "other", False, None, 100.0, None),
        (5, 1, "C", months[0], "other", False, 10.0, 60.0, 10.0),  # not awarded
        (6, 2, "D", months[0], "other", False, 10.0, 100.0, 10.0),  # a firm without any closed month
        (7, 1, "E", months[1], "other", False, 8.0, 100.0, 8.0),
    ], "seq long, firm_id long, contract string, month date, segment string, bonded boolean, amount double, "
       "probability double, scheduled_revenue double")
    anchor = spark.createDataFrame([(1, months[1])], "firm_id long, anchor date")
    got = work_in_progress(with_codes(schedule), anchor).orderBy("contract").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("A", None, None, months[0], months[3], "active", 100.0, 30.0, 50.0, 37.5, 20.0),
        ("B", "Other", False, months[3], months[3], "not_started", None, 0.0, 0.0, None, None),
        ("E", "Other", False, months[1], months[1], "finished", 8.0, 8.0, 0.0, 100.0, 0.0),
    ]
