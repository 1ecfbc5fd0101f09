"""Close report, plan fade, revenue coverage and backlog scenarios against reference SQL."""

from __future__ import annotations

import pytest

from ledgercast.plans import close_report, coverage, plan_fade, revenue, scenarios
from ledgercast.reference_sql import reference_sql
from tests.compare import assert_same

CASES = [
    ("close_report", close_report.close_report_job, ["firm_id", "measure", "period"]),
    ("plan_fade", plan_fade.plan_fade_job, ["firm_id", "kind", "month"]),
    ("revenue_coverage", coverage.revenue_coverage_job, ["firm_id", "month"]),
    ("backlog_scenarios", scenarios.backlog_scenarios_job, ["firm_id", "scenario", "month"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), reference_sql(f"plans/{name}.sql"), root, key, atol=1e-3)


def test_expected_scenario_is_the_backlog_projection(spark, sf001):
    got = scenarios.backlog_scenarios_job(spark, sf001).where("scenario = 'expected'").toPandas()
    want = revenue.backlog_projection_job(spark, sf001).where("kind = 'forecast'").toPandas()
    key = ["firm_id", "month"]
    both = got.merge(want, on=key, suffixes=("", "_projected"))
    assert len(both) == len(got) == len(want) > 0
    assert both.balance.to_numpy() == pytest.approx(both.balance_projected.to_numpy(), nan_ok=True)
    assert got.shortfall.dropna().abs().max() < 1


def test_plans_of_one_month(spark):
    # made-up plans for March: 10, 7, 9, 6; the two falls are equal, and the first one counts
    history = spark.createDataFrame(
        [(1, "profit", "2024-11-01", [None, 1.0, None, 10.0]), (1, "profit", "2024-12-01", [None, None, 7.0]),
         (1, "profit", "2025-01-01", [None, 9.0]), (1, "profit", "2025-02-01", [6.0])],
        "firm_id long, kind string, closing_month string, plan array<double>",
    ).selectExpr("firm_id", "kind", "DATE(closing_month) closing_month", "plan")
    booked = spark.createDataFrame([(1, 5.0, 4.0, False)], "firm_id long, revenue double, profit double, is_placeholder boolean")
    got = plan_fade.plan_fade(history, booked.selectExpr("*", "DATE'2025-03-01' month")).where("month = '2025-03-01'").first()
    assert tuple(got)[3:8] == (4, 10.0, 6.0, 4.0, 3.0) and str(got["cut_at"]) == "2024-12-01"
    assert (got["actual"], got["miss"]) == (4.0, 2.0)
