"""Chronic out-patient cases: the claim backlog matrix and the case register.

Chronic out-patient care is claimed case by case like in-patient care but
has its own status codes and queues. The backlog counts open chronic claims
per queue in two week buckets (days since the last update to one decimal);
the register lists every chronic case outside the closed statuses with its
hospital, patient and geography. For pensioners the patient's district is
the home district, for employees the district of posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import code_owner, days_from_hours, fiscal_quarter, fiscal_year, key_parent
from casewise.operators.backlog import backlog_matrix, waiting_hours, week_bucket
from casewise.operators.locations import district_and_state
from casewise.plans import rules as R
from casewise.sources import warehouse

# Queue holding a chronic claim, by status code.
CHRONIC_OWNERS = {
    "MEDCO": ["CD407", "CD410"],
    "MITHRA": ["CD402", "CD403", "CD12000"],
    "COEX": ["CD404"],
    "COTD": ["CD405"],
    "COCH": ["CD406", "CD408"],
    "CEO": ["CD409"],
}
TRUST_QUEUES = ["coex", "cotd", "coch", "ceo"]
HOSPITAL_QUEUES = ["medco", "mithra"]
# Statuses of closed chronic cases, left out of the register.
CLOSED_CHRONIC_STATUSES = ["CD4", "CD401X", "CD419"]


def chronic_backlog(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Two week buckets x chronic queues, with trust and hospital subtotals."""
    t = warehouse(spark, source)
    cases = t.chronic_cases.select("chronic_id", "chronic_status", "lst_upd_dt").distinct()
    aged = (cases.withColumn("owner", code_owner("chronic_status", CHRONIC_OWNERS))
            .withColumn("waiting_days", days_from_hours(waiting_hours("lst_upd_dt", as_of), 1))
            .withColumn("waiting_bucket", week_bucket(F.col("waiting_days"), R.WEEK_BUCKETS)))
    cols = {k.lower(): k for k in CHRONIC_OWNERS}
    out = backlog_matrix(spark, aged, "waiting_bucket", R.WEEK_BUCKETS, "owner", cols,
                         {"at_trust": TRUST_QUEUES, "at_hospital": HOSPITAL_QUEUES})
    return out.select("waiting_bucket", "at_trust", *TRUST_QUEUES, "at_hospital", *HOSPITAL_QUEUES)


def chronic_case_register(spark: SparkSession, source) -> DataFrame:
    """Every chronic case outside the closed statuses, with fiscal year and
    quarter of registration, hospital, patient and districts."""
    t = warehouse(spark, source)
    cases = t.chronic_cases.filter(~F.col("chronic_status").isin(CLOSED_CHRONIC_STATUSES))
    hospitals = t.hospitals.select(F.col("hosp_id").alias("hosp_code"), F.col("hosp_name").alias("hospital_name"),
                                   F.col("dist_id").alias("hospital_district_code"),
                                   F.when(F.col("hosp_type") == "C", "Corporate")
                                   .when(F.col("hosp_type") == "G", "Government").alias("hospital_type"))
    patients = cases.select(
        "*", F.col("card_no").alias("patient_card_no"),
        key_parent("card_no").alias("patient_family_card_no"), F.col("name").alias("patient_name"),
        F.when(F.col("card_type") == "P", "Pensioner").when(F.col("card_type") == "E", "Employee")
        .alias("patient_type"),
        F.when(F.col("relation").isNull(), F.lit(None).cast("int"))
        .when(F.col("relation") == "0", F.lit(0)).otherwise(F.lit(1)).alias("is_dependent"),
        F.when(F.col("gender") == "M", "Male").when(F.col("gender") == "F", "Female").otherwise("").alias("_gender"),
        F.col("district_code").alias("patient_district_code"),
        F.col("post_dist").alias("posting_district_code")).drop("gender").withColumnRenamed("_gender", "gender")
    hosp_geo = district_and_state(t.locations, "hospital_district_code", "hospital_district", "hospital_state")
    home_geo = district_and_state(t.locations, "patient_district_code", "patient_district", "patient_state")
    post_geo = district_and_state(t.locations, "posting_district_code", "posting_district", "posting_state")
    names = t.code_names.select(F.col("cmb_dtl_id").alias("chronic_status"),
                                F.col("cmb_dtl_name").alias("chronic_status_name"))
    rows = (patients.join(hospitals, "hosp_code", "left").join(hosp_geo, "hospital_district_code", "left")
            .join(home_geo, "patient_district_code", "left")
            .join(post_geo, "posting_district_code", "left").join(names, "chronic_status", "left"))
    final_district = (F.when(F.col("card_type") == "P", F.col("patient_district"))
                      .when(F.col("card_type") == "E", F.col("posting_district")))
    return rows.select(
        fiscal_year("chronic_regn_date").alias("fiscal_year"), fiscal_quarter("chronic_regn_date").alias("quarter"),
        "chronic_id", "chronic_no", "hosp_code", "hospital_name", "hospital_type", "hospital_district",
        "hospital_state", "chronic_status", "chronic_status_name", "chronic_regn_date",
        F.col("lst_upd_dt").alias("case_status_date"), "pck_appv_amt", "tot_pckg_amt", "claim_amount", "clm_sub_dt",
        "consultation_amt", "patient_card_no", "patient_family_card_no", "patient_name", "employee_no",
        "patient_type", "is_dependent", "age", "gender", "patient_district", "patient_state", "posting_district",
        "posting_state", final_district.alias("patient_district_final"))
