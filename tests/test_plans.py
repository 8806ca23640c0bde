"""Physical plans of every stored report: no Cartesian products or
nested-loop joins, no Python evaluation, no window without a partition key,
and filters reaching the log scan."""

import re

import pytest

from casewise.plans.refresh import REPORTS, build_report

UNWANTED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plan(spark, sf_small, name):
    plan = _plan(build_report(spark, name, sf_small, "2026-12-01 00:00:00"))
    for op in UNWANTED:
        assert op not in plan, f"{name}: {op}"
    assert not re.search(r"Window \[.*\], \[\], \[", plan), f"{name}: window without partition key"


def test_log_filters_are_pushed(spark, sf_small):
    plan = _plan(build_report(spark, "trust_doctor_daily_activity", sf_small, "2026-12-01 00:00:00"))
    scan = [line for line in plan.splitlines() if "case_audit" in line and "FileScan" in line]
    assert scan and "PushedFilters: [IsNotNull(crt_dt), GreaterThanOrEqual(crt_dt" in scan[0]
    assert "ReadSchema: struct<case_id:string,act_id:string,act_by:string,crt_dt:timestamp_ntz>" in scan[0]
