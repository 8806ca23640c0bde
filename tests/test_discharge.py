"""Discharge facilitation flags from a claim checklist (checklist rows are
made up for the test; cases come from the sf0.01 tables)."""

from pyspark.sql import functions as F

from casewise.plans.activity import discharge_facilitation


def test_checklist_flags(spark, sf_small):
    plain = discharge_facilitation(spark, sf_small)
    ids = [r.case_id for r in plain.select("case_id").distinct().orderBy("case_id").limit(2).collect()]
    checklist = spark.createDataFrame([(ids[0], "Y", None), (ids[0], None, "Y"), (ids[1], "N", "N")],
                                      "case_id string, pat_dis_ltr_yn string, dis_photo_avail_yn string")
    flagged = discharge_facilitation(spark, sf_small, checklist)
    assert flagged.count() == plain.count()
    got = {r.case_id: (r.is_discharge_letter_upload, r.is_cex_verified)
           for r in flagged.filter(F.col("case_id").isin(ids)).collect()}
    assert got == {ids[0]: (1, 1), ids[1]: (0, 0)}
    assert flagged.filter(~F.col("case_id").isin(ids) & (F.col("is_cex_verified") != 0)).count() == 0
    assert plain.filter(F.col("is_cex_verified").isNotNull()).count() == 0
