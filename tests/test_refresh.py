"""Nightly rebuild: stored reports equal the live ones, stamps and freshness."""

import tempfile

from pyspark.sql import functions as F

from casewise.plans.refresh import REPORTS, build_report, read_report, rebuild_reports, report_freshness

FIRST = "2026-12-01 00:00:00"
SECOND = "2026-12-02 00:00:00"


def test_rebuild_overwrites_and_probes(spark, sf_small):
    target = tempfile.mkdtemp(prefix="reports-")
    some = ["preauth_backlog_matrix", "registry_card_union", "approved_amount_bands"]
    first = {r.report: r for r in rebuild_reports(spark, sf_small, target, FIRST, some).collect()}
    assert all(r.status == "fresh" for r in first.values())

    rebuild_reports(spark, sf_small, target, SECOND, some[:1])
    probe = {r.report: r for r in report_freshness(spark, target, [*some, "never_stored"], SECOND).collect()}
    assert probe["preauth_backlog_matrix"].status == "fresh"
    assert probe["registry_card_union"].status == "stale"
    assert probe["never_stored"].status == "missing"

    stored = read_report(spark, target, "preauth_backlog_matrix")
    assert stored.select("last_refreshed_dt").distinct().count() == 1
    live = build_report(spark, "preauth_backlog_matrix", sf_small, SECOND)
    assert sorted(stored.drop("last_refreshed_dt").collect()) == sorted(live.collect())
    assert probe["preauth_backlog_matrix"].rows == live.count() == 3


def test_every_report_is_stored(spark, sf_small):
    target = tempfile.mkdtemp(prefix="reports-")
    out = rebuild_reports(spark, sf_small, target, FIRST)
    assert out.count() == len(REPORTS)
    assert out.filter(F.col("status").isin("missing", "stale")).count() == 0


def test_failing_report_does_not_stop_the_rebuild(spark, sf_small):
    from casewise.plans import refresh

    def broken(spark, source):
        raise ValueError("made-up failure for the test")

    refresh.REPORTS["broken_for_test"] = broken
    try:
        target = tempfile.mkdtemp(prefix="reports-")
        out = {r.report: r for r in rebuild_reports(spark, sf_small, target, FIRST,
                                                    ["broken_for_test", "registry_card_union"]).collect()}
    finally:
        del refresh.REPORTS["broken_for_test"]
    assert out["broken_for_test"].status == "failed" and "made-up failure" in out["broken_for_test"].error
    assert out["registry_card_union"].status == "fresh" and out["registry_card_union"].error is None


def test_shared_tables_give_the_live_result(spark, sf_small):
    target = tempfile.mkdtemp(prefix="reports-")
    names = ["allowance_eligible_paid", "govt_hospital_deliveries", "chemo_gap_days"]
    rebuild_reports(spark, sf_small, target, FIRST, names)
    for name in names:
        stored = read_report(spark, target, name).drop("last_refreshed_dt")
        live = build_report(spark, name, sf_small, FIRST)
        assert sorted(map(str, stored.collect())) == sorted(map(str, live.select(*stored.columns).collect()))


def test_empty_report_is_probed_as_empty(spark, sf_small):
    from casewise.plans import refresh
    from casewise.sources import warehouse

    def nothing_pending(spark, source):
        return warehouse(spark, source).cases.filter(F.col("case_status") == "no-such-status").select("case_id")

    refresh.REPORTS["empty_for_test"] = nothing_pending
    try:
        target = tempfile.mkdtemp(prefix="reports-")
        (row,) = rebuild_reports(spark, sf_small, target, FIRST, ["empty_for_test"]).collect()
    finally:
        del refresh.REPORTS["empty_for_test"]
    assert (row.report, row.rows, row.status) == ("empty_for_test", 0, "empty")
