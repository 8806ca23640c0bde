"""Reimbursement claims (medical reimbursement outside the cashless route):
the online and offline registers and the workflow audit.

A claim's hospital is the network hospital it names, else the text entered
for it. The dispatch date is the latest closed workflow step of the claim
(a grouped max, joined back on the claim). Audit steps are classed by the
group that acted (role), by status into online or offline claims and into
verified, approved or pending; inward register entries of the receiving
desks are added as offline steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import code_owner, fiscal_year
from casewise.operators.locations import district_and_state
from casewise.sources import warehouse

CLAIM_APPROVED_STATUS = "CD0011"
CLOSED_STEP = "C"
# Role of the group that acted on a claim.
AUDIT_ROLES = {
    "a_REX": ["GP0008", "GP0001"],
    "c_CPD": ["GP0003"],
    "b_DYEO-TECHNICAL": ["GP0002"],
    "d_JEO-MR": ["GP0007"],
    "e_EO-EHS": ["GP701"],
    "g_CEO-MR": ["GP0004"],
}
# Statuses that mark an offline claim.
OFFLINE_STATUSES = ["CD610", "CD006", "CD005", "CD004", "CD606", "CD003", "CD034", "CD593", "CD598", "CD604",
                    "CD592", "CD605", "CD599", "CD00020", "CD595"]
# Class of a step by status (first match wins).
AUDIT_CLASSES = {
    "b_Approved": ["CD006", "CD0011"],
    "a_Verified": ["CD610", "CD005", "CD004", "CD606", "CD003", "CDAB0002", "CDAP003", "CD604", "CD605", "CD0006",
                   "CD0007", "CD00045", "CD00040", "CD0009", "CD00050"],
    "c_Pending": ["CDAB0003", "CD593", "CD598", "CDAP004", "CD592", "CD0013", "CDAB0008", "CD599", "CD00020",
                  "CDAPDCL4", "CD00039", "CD00026", "CD0008", "CD0010", "CD00031", "CD00021", "CD00038"],
}
# Designations of the desks that receive paper claims (inward register).
INWARD_DESIGNATIONS = ["DG925", "DG10057", "DG9995", "DG2020", "DG150", "DG225"]
INWARD_ROLE = "a_REX"

REGISTER_LAYOUT = ["register", "claim_number", "hosp_name", "hosp_type", "hospital_district", "patient_type",
                   "speciality_name", "procedure_name", "treatment_type", "admitted_dt", "discharge_date",
                   "total_claimed_amount", "approved_amount", "claim_status_name", "claim_submitted_date",
                   "claim_approved_date", "dispatched_date"]


def _user_name(first: Column, middle: Column, last: Column) -> Column:
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(middle, F.lit("")), F.lit(" "),
                    F.coalesce(last, F.lit("")))


def _dispatch_dates(t) -> DataFrame:
    return (t.reimbursement_audit.filter(F.col("rec_status") == CLOSED_STEP).groupBy("claim_seq")
            .agg(F.max("crt_dt").alias("dispatched_date")))


def _register(t, claims: DataFrame) -> DataFrame:
    """Shared enrichment: submission step, hospital, speciality, district, dispatch."""
    flow = t.workflow_details.select("sno", F.col("transaction_id").alias("patient_seq"), "case_speciality",
                                     F.col("submitted_dt").alias("claim_submitted_date"))
    hosp = t.hospitals.select(F.col("hosp_id").alias("_hosp_key"), F.col("hosp_name").alias("_network_name"),
                              F.col("dist_id").alias("_dist"))
    geo = district_and_state(t.locations, "_dist", "hospital_district", "_hospital_state")
    spec = t.specialities.select(F.col("dis_main_id").alias("case_speciality"),
                                 F.col("dis_main_name").alias("speciality_name"))
    return (claims.join(flow, "patient_seq", "left").join(hosp, "_hosp_key", "left").join(geo, "_dist", "left")
            .join(spec, "case_speciality", "left").join(_dispatch_dates(t), "claim_seq", "left")
            .withColumn("hosp_name", F.coalesce("_network_name", "_hosp_key")))


def online_reimbursement_register(spark: SparkSession, source) -> DataFrame:
    """Online claims, distinct, with status name, submission, approval (when
    the status is the approved one) and dispatch dates."""
    t = warehouse(spark, source)
    claims = t.online_reimbursements.withColumn("_hosp_key", F.coalesce("hospital_other_name", "other_hosp_name"))
    names = t.code_names.groupBy("cmb_dtl_id").agg(F.min("cmb_dtl_name").alias("claim_status_name"))
    rows = _register(t, claims).join(names, F.col("claim_status") == F.col("cmb_dtl_id"), "left")
    return rows.select(
        "sno", F.col("claim_seq").alias("claim_number"), F.col("user_type").alias("employee_type"),
        F.col("emp_designation").alias("employee_designation"), "patient_name", "patient_gender",
        F.col("dept_name").alias("department_name"), "hosp_name", "hosp_type", "hospital_district", "patient_type",
        "speciality_name", "procedure_name", "treatment_type", "admitted_dt", "discharge_date",
        "total_claimed_amount", F.col("total_netadm_amnt").alias("approved_amount"), "claim_status_name",
        "claim_submitted_date",
        F.when(F.col("claim_status") == CLAIM_APPROVED_STATUS, F.col("lst_upd_dt")).alias("claim_approved_date"),
        "dispatched_date").distinct()


def offline_reimbursement_register(spark: SparkSession, source) -> DataFrame:
    """Offline (paper) claims with the approved amount and its date."""
    t = warehouse(spark, source)
    claims = t.offline_reimbursements.withColumn("_hosp_key", F.coalesce("other_hosp_name", "hosp_name")).drop(
        "hosp_name")
    rows = _register(t, claims)
    return rows.select(
        F.col("claim_seq").alias("claim_number"), "hosp_name", "hosp_type", "hospital_district", "patient_type",
        "speciality_name", "procedure_name", "treatment_type", "admitted_dt", "discharge_date",
        "total_claimed_amount", F.col("ctd_net_admissble_amount").alias("approved_amount"), "claim_submitted_date",
        F.col("lst_upd_dt").alias("claim_approved_date"), "dispatched_date")


def reimbursement_registers(spark: SparkSession, source) -> DataFrame:
    """Online and offline registers stacked in one layout."""
    online = online_reimbursement_register(spark, source).withColumn("register", F.lit("online"))
    offline = (offline_reimbursement_register(spark, source).withColumn("register", F.lit("offline"))
               .withColumn("claim_status_name", F.lit(None).cast("string")))
    return online.select(*REGISTER_LAYOUT).unionByName(offline.select(*REGISTER_LAYOUT))


def reimbursement_audit_log(spark: SparkSession, source) -> DataFrame:
    """Workflow steps with role, online/offline type and class, plus inward
    register entries of the receiving desks; fiscal year of each step."""
    t = warehouse(spark, source)
    users = t.scheme_users.select("user_id", "dsgn_id", _user_name(F.col("first_name"), F.col("middle_name"),
                                                                    F.col("last_name")).alias("user_name"))
    steps = t.reimbursement_audit.join(users.withColumnRenamed("user_id", "crt_usr").drop("dsgn_id"), "crt_usr",
                                       "left")
    steps = steps.select(
        "claim_seq", F.col("current_group_id").alias("acting_group"),
        code_owner("current_group_id", AUDIT_ROLES).alias("role_name"), "user_name",
        F.col("case_status").alias("case_status_id"),
        F.when(F.col("case_status").isin(OFFLINE_STATUSES), "offline").otherwise("online").alias("mr_type"),
        code_owner("case_status", AUDIT_CLASSES).alias("step_class"), "crt_dt")
    inward = (t.inward_register.join(users.withColumnRenamed("user_id", "crt_usr"), "crt_usr", "left")
              .filter(F.col("dsgn_id").isin(INWARD_DESIGNATIONS))
              .select(F.col("inward_id").alias("claim_seq"), F.col("dsgn_id").alias("acting_group"),
                      F.lit(INWARD_ROLE).alias("role_name"), "user_name", F.lit("inward").alias("case_status_id"),
                      F.lit("offline").alias("mr_type"), F.lit("inward").alias("step_class"), "crt_dt"))
    out = steps.unionByName(inward)
    return out.withColumn("step_fy", fiscal_year("crt_dt"))
