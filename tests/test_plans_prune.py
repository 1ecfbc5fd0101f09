"""Physical plans read only the columns a job needs from the largest table."""

from __future__ import annotations

import re

import pytest

from ledgercast.plans import revenue


def _schedule_scans(df) -> list[str]:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scans = [line for line in plan.splitlines() if "contract_schedule" in line]
    return [m for line in scans for m in re.findall(r"ReadSchema: (struct<[^\]]*?>)(?:,|$| )", line)]


@pytest.mark.parametrize("job", [revenue.probable_new_work_job, revenue.backlog_projection_job,
                                 revenue.staffing_demand_job, revenue.segment_backlog_job])
def test_schedule_scans_skip_free_text(spark, sf001, job):
    schemas = _schedule_scans(job(spark, sf001))
    assert schemas, "no schedule scan found"
    assert all("description" not in s for s in schemas), schemas
