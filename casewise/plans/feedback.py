"""Feedback reports: hospital daily forms, bedside visits, coordinator
service satisfaction and the health-worker follow-up of discharged patients.

Answers are scored or decoded with column expressions and joins to small
value lists (broadcast by size, all in one pipeline); nothing is grouped by a
hospital or a user, so a busy hospital never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import fiscal_quarter, fiscal_year, full_name, score_answer
from casewise.functions.calendar import as_timestamp
from casewise.operators.codes import decode
from casewise.operators.locations import district_and_state
from casewise.plans import rules as R
from casewise.sources import warehouse
from casewise.sources.schemas import FEEDBACK_QUESTIONS

BEDSIDE_ANSWERS = ["treatment_provided", "food_provided", "facilities", "money_before_adm", "money_at_adm",
                   "money_after_adm"]
PUSH_AFTER_DAYS = 3
NEVER_PUSHED_DAYS = 10
FEEDBACK_SLA_DAYS = 8
EARLY_MONTHS_END = "2023-11-30"
EARLY_MONTHS_LABEL = "Until Nov 23"


def _gender(c: str) -> Column:
    return F.when(F.col(c) == "M", "Male").when(F.col(c) == "F", "Female")


def _hospitals(t) -> DataFrame:
    h = t.hospitals.select("hosp_id", "hosp_name", "dist_id", "isactive_ap", "govt_hosp_type",
                           F.when(F.col("hosp_type") == "C", "Corporate").when(F.col("hosp_type") == "G", "Government")
                           .alias("hosp_type"))
    return h.join(district_and_state(t.locations, "dist_id", "hospital_district", "hospital_state"), "dist_id", "left")


def _users(t, key: str) -> DataFrame:
    return t.staff_users.select(F.col("user_id").alias(key), F.col("new_emp_code").alias("staff_code"),
                                full_name("first_name", "last_name").alias("staff_name"),
                                _gender("gender").alias("staff_gender"))


def hospital_daily_feedback(spark: SparkSession, source) -> DataFrame:
    """Each daily feedback form with every answer decoded from the value list,
    the hospital, the submitting coordinator and the fiscal year."""
    t = warehouse(spark, source)
    values = t.feedback_values.select(F.col("range_id").alias("cmb_dtl_id"), F.col("range_value").alias("cmb_dtl_name"))
    forms = decode(t.hospital_feedback_forms, values, {q: f"{q}_answer" for q in FEEDBACK_QUESTIONS})
    rows = forms.join(_hospitals(t).drop("isactive_ap"), "hosp_id", "left").join(_users(t, "crt_usr"), "crt_usr",
                                                                                  "left")
    return rows.select("hosp_feedback_id", "hosp_id", "hosp_name", "hosp_type", "govt_hosp_type", "hospital_district",
                       "hospital_state", *[F.col(f"{q}_answer").alias(q) for q in FEEDBACK_QUESTIONS],
                       F.col("crt_usr").alias("user_id"), "staff_code", "staff_name", "staff_gender",
                       F.col("crt_dt").alias("feedback_submitted_date"), fiscal_year("crt_dt").alias("feedback_fy"))


def bedside_visit_feedback(spark: SparkSession, source) -> DataFrame:
    """Bedside visits to patients of active hospitals with the six answers
    scored 1 (YES) / 0 (NO), the visiting coordinator and fiscal period."""
    t = warehouse(spark, source)
    visits = t.bedside_visits
    cases = t.cases.select("case_id", "case_patient_no", "case_hosp_code")
    patients = t.patients.select(F.col("patient_id").alias("case_patient_no"),
                                 F.col("ration_card_no").alias("patient_ration_card_no"))
    hospitals = _hospitals(t).filter(F.col("isactive_ap") == "Y").drop("isactive_ap").withColumnRenamed(
        "hosp_id", "case_hosp_code")
    names = t.code_names.select(F.col("cmb_dtl_id").alias("case_status"), F.col("cmb_dtl_name").alias("case_status_name"))
    rows = (visits.join(cases, "case_id").join(hospitals, "case_hosp_code").join(patients, "case_patient_no", "left")
            .join(_users(t, "crt_usr"), "crt_usr", "left").join(names, "case_status", "left"))
    return rows.select(
        "case_id", "case_status", "case_status_name", "case_patient_no", "patient_name", "capture_date",
        *[score_answer(a, yes=["YES"], no=["NO"]).alias(a) for a in BEDSIDE_ANSWERS], "patient_ration_card_no",
        F.col("case_hosp_code").alias("hosp_id"), "hosp_name", "hospital_district", "hospital_state", "hosp_type",
        F.col("crt_usr").alias("user_id"), "staff_code", "staff_name", "staff_gender",
        F.col("crt_dt").alias("visit_date"), fiscal_year("crt_dt").alias("visit_fy"),
        fiscal_quarter("crt_dt").alias("visit_quarter"))


def coordinator_service_feedback(spark: SparkSession, source) -> DataFrame:
    """Discharge feedback on the hospital coordinator's service, scored 1 (Y)
    / 0 (N) and credited to the user who registered the case."""
    t = warehouse(spark, source)
    fb = t.discharge_feedback.select("case_id", "mithra_service_satisfaction",
                                     F.col("crt_dt").alias("feedback_submitted_date")).distinct()
    cases = t.cases.select("case_id", "case_patient_no", "case_hosp_code", "case_regn_date", "cs_dis_dt", "crt_usr")
    patients = t.patients.select(F.col("patient_id").alias("case_patient_no"), "ration_card_no", "uhidvalue", "age",
                                 _gender("gender").alias("patient_gender"), F.col("district_code").alias("_pd"))
    pat_geo = district_and_state(t.locations, "_pd", "patient_district", "patient_state")
    hospitals = _hospitals(t).drop("isactive_ap").withColumnRenamed("hosp_id", "case_hosp_code")
    rows = (cases.join(fb, "case_id").join(hospitals, "case_hosp_code", "left")
            .join(patients, "case_patient_no", "left").join(pat_geo, "_pd", "left")
            .join(_users(t, "crt_usr"), "crt_usr", "left"))
    return rows.select(
        "case_id", "case_patient_no", "ration_card_no", "uhidvalue", "patient_gender", "age", "patient_district",
        "patient_state", "case_regn_date", F.col("cs_dis_dt").alias("discharged_date"), "feedback_submitted_date",
        F.col("case_hosp_code").alias("hosp_id"), "hosp_name", "hosp_type", "govt_hosp_type", "hospital_district",
        "hospital_state", F.col("crt_usr").alias("user_id"), "staff_code", "staff_name", "staff_gender",
        "mithra_service_satisfaction",
        score_answer("mithra_service_satisfaction", yes=["Y"], no=["N"]).alias("is_mithra_satisfied"),
        fiscal_year("case_regn_date").alias("case_registered_fy"), fiscal_year("cs_dis_dt").alias("discharged_fy"),
        fiscal_year("feedback_submitted_date").alias("feedback_fy"))


def _days(start: Column, end: Column) -> Column:
    """Elapsed days between two times (seconds / 86,400), unsigned."""
    return F.abs(F.timestamp_diff("SECOND", start, end).cast("double") / F.lit(86400.0))


def health_worker_feedback(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Discharged patients followed up by health workers: whether the case
    was pushed (three days after discharge), the days it took (ten if never),
    the final district and secretariat (a transfer record replaces both, even
    with NULL), the health centre (the secretariat's second parent link),
    the feedback given and whether it came within eight days of discharge
    (counted to ``as_of`` while none came)."""
    t = warehouse(spark, source)
    now = as_timestamp(as_of)
    loc = t.locations.select("loc_id", "loc_name", "old_loc_parnt_id")
    name_of = loc.select(F.col("loc_id").alias("_id"), F.col("loc_name").alias("_name"))
    centre_of = (loc.alias("s").join(loc.alias("p"), F.col("s.old_loc_parnt_id") == F.col("p.loc_id"))
                 .select(F.col("s.loc_id").alias("_sid"), F.col("p.loc_name").alias("_centre")))
    ds = t.discharges
    tr = t.patient_transfers.withColumn("_transferred", F.lit(1))
    fb = t.discharge_feedback.select("case_id", "free_services", "hospital_service_satisfaction",
                                     "mithra_service_satisfaction", "total_amt_coll", "doctor_services",
                                     "nurse_services", F.col("crt_dt").alias("feedback_submitted_date"))
    rows = (ds.join(tr, "case_id", "left").join(fb, "case_id", "left")
            .join(name_of.withColumnRenamed("_id", "district_id").withColumnRenamed("_name", "trans_district_name"),
                  "district_id", "left")
            .join(name_of.withColumnRenamed("_id", "sachivalayam_id")
                  .withColumnRenamed("_name", "trans_sachivalayam_name"), "sachivalayam_id", "left")
            .join(centre_of.withColumnRenamed("_sid", "sachivalayam_code").withColumnRenamed("_centre", "ds_centre"),
                  "sachivalayam_code", "left")
            .join(centre_of.withColumnRenamed("_sid", "sachivalayam_id").withColumnRenamed("_centre", "tr_centre"),
                  "sachivalayam_id", "left")
            .join(t.hospitals.select("hosp_id", "hosp_type", "govt_hosp_type"), "hosp_id", "left"))
    transferred = F.col("_transferred").isNotNull()
    waited = F.when(F.col("feedback_submitted_date").isNull(), _days(F.col("cs_dis_dt"), now)).otherwise(
        _days(F.col("cs_dis_dt"), F.col("feedback_submitted_date")))
    month = F.when(F.to_date("cs_dis_dt") <= F.lit(EARLY_MONTHS_END).cast("date"), F.lit(EARLY_MONTHS_LABEL)) \
        .otherwise(F.date_format("cs_dis_dt", "MMMM yy"))
    return rows.select(
        "case_id", "patient_id", "patient_name", "hosp_id", "hosp_name", "hosp_type", "govt_hosp_type", "cs_dis_dt",
        month.alias("discharge_month"), "anm_push_date",
        F.when(F.col("cs_dis_dt").isNotNull() & (_days(F.col("cs_dis_dt"), now) >= PUSH_AFTER_DAYS), 1).otherwise(0)
        .alias("is_case_pushed"),
        F.when(F.col("anm_push_date").isNull(), F.lit(float(NEVER_PUSHED_DAYS)))
        .otherwise(_days(F.col("cs_dis_dt"), F.col("anm_push_date"))).alias("days_to_push"),
        transferred.cast("int").alias("is_transferred"),
        F.when(transferred, F.col("trans_district_name")).otherwise(F.col("patient_district")).alias("final_district"),
        F.when(transferred, F.col("trans_sachivalayam_name")).otherwise(F.col("sachivalayam_name"))
        .alias("final_secretariat"),
        F.coalesce("tr_centre", "ds_centre").alias("final_health_centre"),
        F.col("feedback_submitted_date").isNotNull().cast("int").alias("is_feedback_submitted"),
        "free_services", "hospital_service_satisfaction", "mithra_service_satisfaction", "total_amt_coll",
        "doctor_services", "nurse_services", "feedback_submitted_date", waited.alias("days_to_feedback"),
        F.when(waited <= FEEDBACK_SLA_DAYS, "Within SLA").otherwise("Beyond SLA").alias("feedback_status"))
