"""Stored tables survive failed writes, every row read is accounted for, and long chains connect.

The rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from casewise.operators.graph import connected_components
from casewise.operators.sketches import approx_distinct
from casewise.plans import actionlog, allowance, refresh
from casewise.session import replace_table
from casewise.sources.ingest import ingest_case_extracts


def test_a_failed_write_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "report")
    replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="on purpose"):
        replace_table(spark.range(9).select(F.raise_error(F.lit("on purpose")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    replace_table(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7


def test_a_report_that_fails_in_a_task_is_listed_and_keeps_its_rows(spark, sf_small, tmp_path, monkeypatch):
    names, target = ["hospital_directory", "active_coordinators"], str(tmp_path / "reports")
    refresh.rebuild_reports(spark, sf_small, target, "2026-12-01 00:00:00", names)
    rows = refresh.read_report(spark, target, "hospital_directory").count()
    monkeypatch.setitem(refresh.REPORTS, "hospital_directory", lambda spark, source: spark.range(3).select(
        F.raise_error(F.lit("on purpose")).cast("long").alias("id")))
    found = {r.report: r for r in refresh.rebuild_reports(spark, sf_small, target, "2026-12-02 00:00:00", names).collect()}
    assert found["hospital_directory"].status == "failed" and found["hospital_directory"].rows == rows
    assert found["active_coordinators"].status == "fresh"


def test_merged_statuses_stay_when_the_log_moves_on(spark, tmp_path):
    def table(name, rows, schema):
        (spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("lst_upd_dt", "crt_dt")
                                                          if c in schema}).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet"))

    log = "case_id string, act_id string, act_order int, crt_dt string"
    table("cases", [("a", "OLD", "2026-01-01"), ("b", "OLD", "2026-01-01")], "case_id string, case_status string, lst_upd_dt string")
    table("case_audit", [("a", "NEW", 1, "2026-02-01")], log)
    target = str(tmp_path / "status")
    actionlog.upsert_case_status(spark, str(tmp_path), target)
    table("case_audit", [("b", "NEXT", 1, "2026-03-01")], log)
    found = actionlog.upsert_case_status(spark, str(tmp_path), target)
    assert {r.case_id: r.case_status for r in found.collect()} == {"a": "NEW", "b": "NEXT"}


def test_benefit_overview_has_rejected_cases(spark, sf_small):
    found = allowance.allowance_benefit_overview(spark, sf_small).select("case_id").distinct()
    decided = spark.read.parquet(f"{sf_small}/cases.parquet").where("cs_apprv_rej_dt >= timestamp_ntz'2023-04-01'")
    assert found.count() == decided.count()


def test_a_chain_of_two_thousand_is_one_component(spark):
    links = spark.range(2000).select(F.col("id").alias("node"), F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("key"))
    found = connected_components(links)
    assert found.count() == 2000 and found.where("component != 0").count() == 0


def test_distinct_estimates(spark):
    rows = spark.range(60_000).select((F.col("id") < 90).cast("int").alias("g"), F.col("id").alias("x"))
    found = {r.g: r.n for r in approx_distinct(rows, ["g"], "x", "n").collect()}
    assert found[1] == 90 and abs(found[0] - 59_910) < 0.05 * 59_910
