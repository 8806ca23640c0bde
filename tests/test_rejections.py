"""Rejected-case districts: the discharge follow-up overrides the patient
district of feedback rejections only (discharge and transfer rows are made up
for the test; cases and locations come from the sf0.01 tables)."""

from pyspark.sql import functions as F

from casewise.plans.cohorts import rejected_case_districts
from casewise.sources import warehouse
from casewise.sources.schemas import SCHEMAS


def test_follow_up_district_override(spark, sf_small):
    t = warehouse(spark, sf_small)
    districts = t.locations.filter(F.col("loc_hdr_id") == "LH6").orderBy("loc_id").limit(2).collect()
    feedback = [r.case_id for r in t.cases.filter(F.col("case_status") == "CDFD354").orderBy("case_id")
                .limit(2).collect()]
    other = t.cases.filter(F.col("case_status") == "CDSC354").orderBy("case_id").first().case_id
    row = {f: None for f in SCHEMAS["discharges"].fieldNames()}
    discharges = spark.createDataFrame(
        [tuple({**row, "case_id": c, "patient_district": districts[0].loc_name}[f]
               for f in SCHEMAS["discharges"].fieldNames()) for c in [*feedback, other]], SCHEMAS["discharges"])
    transfers = spark.createDataFrame([(feedback[1], districts[1].loc_id, None, None)], SCHEMAS["patient_transfers"])

    plain = {r.case_id: r for r in rejected_case_districts(spark, sf_small).collect()}
    moved = {r.case_id: r for r in rejected_case_districts(spark, sf_small, discharges, transfers).collect()}
    assert plain.keys() == moved.keys()
    assert moved[feedback[0]].patient_district == districts[0].loc_name
    assert moved[feedback[1]].patient_district == districts[1].loc_name
    assert moved[feedback[1]].patient_state is not None
    assert moved[other].patient_district == plain[other].patient_district
    untouched = set(plain) - set(feedback)
    assert all(moved[c] == plain[c] for c in untouched)
