"""Invariants: measures counted once keep their totals, even splits keep the
parent amount, matrix subtotals equal their parts, lookups keep row counts,
and the number of shuffle partitions never changes a result."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casewise.plans import backlog, lifecycle, registry
from casewise.plans.propensity import propensity_features
from casewise.plans.refresh import build_report
from casewise.sources import warehouse


def test_lifecycle_counts_case_amounts_once(spark, sf_small):
    wide = lifecycle.case_lifecycle_wide(spark, sf_small)
    cases = warehouse(spark, sf_small).cases
    got = wide.agg(F.sum("case_claim_paid_amount"), F.sum("case_preauth_initiated_amount")).first()
    want = cases.agg(F.sum("cs_cl_amount"), F.sum("tot_pckg_amt")).first()
    assert tuple(got) == tuple(want)
    assert wide.select("case_id").distinct().count() == cases.count()


def test_even_split_keeps_parent_amount(spark, sf_small):
    rows = registry.registry_case_lines(spark, sf_small)
    per_case = rows.groupBy("case_id").agg(F.sum("line_preauth_amt").alias("s"), F.count(F.lit(1)).alias("n"))
    parents = warehouse(spark, sf_small).cases.select("case_id", "pck_appv_amt")
    for r in per_case.join(parents, "case_id").collect():
        if r.pck_appv_amt is not None:
            assert abs(r.s - r.pck_appv_amt) <= Decimal("0.01") * r.n


def test_matrix_subtotals(spark, sf_small):
    for r in backlog.preauth_backlog_matrix(spark, sf_small).collect():
        assert r.hospital_total == r.medco + r.mithra
        assert r.trust_total == r.pex + r.ppd + r.ptd + r.eo


def test_lookups_keep_row_counts(spark, sf_small):
    t = warehouse(spark, sf_small)
    raised = t.cases.filter(F.col("cs_preauth_dt").isNotNull()).count()
    assert propensity_features(spark, sf_small).count() == raised


@pytest.mark.parametrize("name", ["case_lifecycle_wide", "allowance_paid_overlap", "chemo_gap_days",
                                  "household_multi_member_cases", "district_procedure_amount_rank",
                                  "reviewer_action_log"])
def test_partition_count_does_not_change_results(spark, sf_small, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = build_report(spark, name, sf_small, "2026-12-01 00:00:00")
            results.append(sorted(map(str, df.collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
