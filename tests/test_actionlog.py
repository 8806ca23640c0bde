"""Action-log upkeep: copy counts add up, and the status merge is idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from casewise.plans.actionlog import count_copies, dedupe_case_audit, merge_latest_status, upsert_case_status
from casewise.sources import warehouse


def test_copies_sum_to_rows(spark, odd_dir):
    out = dedupe_case_audit(spark, odd_dir)
    total = warehouse(spark, odd_dir).case_audit.count()
    assert out.agg(F.sum("copies")).first()[0] == total
    assert out.count() == out.drop("copies").distinct().count()


def test_count_copies_null_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    assert sorted(tuple(r) for r in count_copies(df).collect()) == [("a", None, 2), ("b", 1, 1)]


def test_merge_rules_and_rerun(spark):
    t = dt.datetime
    snap = spark.createDataFrame(
        [("c1", "CD1", t(2024, 1, 1)), ("c2", "CD2", t(2024, 1, 5)), ("c3", None, None), ("c4", "CD4", t(2024, 1, 1))],
        "case_id string, case_status string, lst_upd_dt timestamp_ntz")
    log = spark.createDataFrame(
        [("c1", "CD15", 3, t(2024, 1, 2)), ("c1", "CD16", 2, t(2024, 1, 2)), ("c1", "CD9", 9, None),
         ("c2", "CD76", 1, t(2024, 1, 5)), ("c3", "CD90", 1, t(2024, 2, 1)), ("zz", "CD1", 1, t(2025, 1, 1))],
        "case_id string, act_id string, act_order int, crt_dt timestamp_ntz")
    once = merge_latest_status(snap, log)
    rows = sorted(tuple(r) for r in once.collect())
    # c1 takes the later action (greater act_order on the tie); c2 is not strictly newer;
    # c3 has no update time to compare with, so it stays; zz is not in the snapshot.
    assert rows == [("c1", "CD15", t(2024, 1, 2)), ("c2", "CD2", t(2024, 1, 5)), ("c3", None, None),
                    ("c4", "CD4", t(2024, 1, 1))]
    twice = sorted(tuple(r) for r in merge_latest_status(once, log).collect())
    assert twice == rows


def test_upsert_rerun_on_tables(spark, sf_small):
    first = upsert_case_status(spark, sf_small)
    t = warehouse(spark, sf_small)
    again = merge_latest_status(first, t.case_audit)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
