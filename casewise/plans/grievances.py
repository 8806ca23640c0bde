"""Grievances and flagged cases with their routing to a committee.

Complaints (grievances) and cases flagged by reviewers are handled by either
the district committee (DDC) or the state committee (SDC). Anything at a
hospital outside the home state goes to the state committee; otherwise a
grievance is routed by its nature (money collection by the amount collected)
and a flag by its status and amount. The hospital of a grievance is its
case's hospital when it names a case, else the hospital it names itself. A
flagged case is shown with its latest flag and the latest flagged amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.calendar import as_timestamp
from casewise.operators.codes import decode
from casewise.operators.latest import latest_per_key
from casewise.operators.locations import district_and_state
from casewise.sources import warehouse

HOME_STATE = "ANDHRA PRADESH"
MONEY_COLLECTION = "MONEY COLLECTION"
MONEY_COLLECTION_LIMIT = 50000
# Committee of each grievance nature other than money collection.
NATURE_COMMITTEE = {
    "REQUEST FOR TREATMENT": "DDC",
    "DENIAL OF ADMISSION": "DDC",
    "DENIAL OF TREATMENT": "DDC",
    "NWH SERVICE DEFICIENCY": "DDC",
    "FOLLOW UP  PACKAGE DENIAL": "DDC",
    "POST DISCHARGE MEDICATION": "DDC",
    "RATION CARD - NEW": "DDC",
    "MITHRA SERVICE DEFICIENCY": "DDC",
    "POST-OP COMPLICATION": "SDC",
    "DEATH CASE": "SDC",
    "OTHERS": "SDC",
    "GENERAL ENQUIRY": "SDC",
}
FLAG_FORWARDED = "Forwarded after flagging"
FLAG_AMOUNT_LIMIT = 20000


def _hospital_details(t, key: str) -> DataFrame:
    hosp = t.hospitals.select(F.col("hosp_id").alias(key), "hosp_name", "hosp_type", "govt_hosp_type",
                              F.col("dist_id").alias("_dist"))
    geo = district_and_state(t.locations, "_dist", "hospital_district", "hospital_state")
    return hosp.join(geo, "_dist", "left").drop("_dist")


def grievance_committee(state: Column, nature: Column, amount: Column, home_state: str = HOME_STATE) -> Column:
    expr = F.when(state != home_state, "SDC")
    expr = expr.when((nature == MONEY_COLLECTION) & (amount <= MONEY_COLLECTION_LIMIT), "DDC")
    expr = expr.when((nature == MONEY_COLLECTION) & (amount > MONEY_COLLECTION_LIMIT), "SDC")
    for name, committee in NATURE_COMMITTEE.items():
        expr = expr.when(nature == name, committee)
    return expr


def flag_committee(state: Column, status_name: Column, amount: Column, home_state: str = HOME_STATE) -> Column:
    return (F.when(state != home_state, "SDC").when(status_name == FLAG_FORWARDED, "SDC")
            .when(amount <= FLAG_AMOUNT_LIMIT, "DDC").when(amount > FLAG_AMOUNT_LIMIT, "SDC"))


def grievance_routing(spark: SparkSession, source, after: str = "2020-12-15",
                      home_state: str = HOME_STATE) -> DataFrame:
    """Grievances created after the start of a day, with hospital, labels and committee."""
    t = warehouse(spark, source)
    g = t.grievances.filter(F.col("crt_dt") > as_timestamp(f"{after} 00:00:00"))
    cases = t.cases.select("case_id", "case_hosp_code")
    g = g.join(cases, "case_id", "left").withColumn("grv_hosp_id", F.coalesce("case_hosp_code", "hosp_id"))
    master = t.grievance_master.select(F.col("gr_seq_id").alias("cmb_dtl_id"), F.col("gr_desc").alias("cmb_dtl_name"))
    g = decode(g, master, {"type_of_gr": "grievance_type", "gr_source": "grievance_source",
                           "gr_nature": "gr_nature_name"})
    g = decode(g, t.code_names, {"call_type": "call_type_name", "gr_on_role": "gr_on_role_name",
                                 "gr_status": "gr_status_name"})
    users = t.staff_users.select("user_id", "first_name")
    g = (g.join(users.select(F.col("user_id").alias("gr_on_usr"), F.col("first_name").alias("gr_on_usr_name")),
                "gr_on_usr", "left")
         .join(users.select(F.col("user_id").alias("crt_usr"), F.col("first_name").alias("crt_usr_name")),
               "crt_usr", "left")
         .join(_hospital_details(t, "grv_hosp_id"), "grv_hosp_id", "left"))
    return g.select(
        "gr_seq_id", "case_id", F.col("grv_hosp_id").alias("hosp_id"), "hosp_name", "hosp_type", "govt_hosp_type",
        "hospital_district", "hospital_state", "grievance_source", "grievance_type", "gr_nature_name",
        "call_type_name", "gr_on_role_name", "gr_on_usr", "gr_on_usr_name", "gr_status", "gr_status_name",
        "crt_usr", "crt_usr_name", "crt_dt", "amount_of_moneycollected",
        grievance_committee(F.col("hospital_state"), F.col("gr_nature_name"), F.col("amount_of_moneycollected"),
                            home_state).alias("committee"))


def flagged_case_routing(spark: SparkSession, source, after: str = "2020-11-30",
                         home_state: str = HOME_STATE) -> DataFrame:
    """Each flagged case's latest flag (ties kept), if created after the start of a day, with
    the latest flagged amount, hospital, labels and committee."""
    t = warehouse(spark, source)
    flags = latest_per_key(t.case_flags, ["case_id"], [F.col("lst_upd_dt").desc()], keep_ties=True)
    flags = flags.filter(F.col("crt_dt") > as_timestamp(f"{after} 00:00:00"))
    audit = t.case_flag_audit.filter(F.col("crt_dt").isNotNull())
    amount = (audit.groupBy("case_id").agg(F.max(F.struct("crt_dt", "amount")).alias("_a"))
              .select("case_id", F.col("_a.amount").alias("amount")))
    cases = t.cases.select("case_id", "case_hosp_code")
    rows = flags.join(cases, "case_id", "left").join(amount, "case_id", "left")
    rows = decode(rows, t.code_names, {"case_status": "case_status_name", "flg_type": "flag_name",
                                       "flg_status": "flag_status_name"})
    rows = rows.join(_hospital_details(t, "case_hosp_code"), "case_hosp_code", "left")
    return rows.select(
        "flg_id", "case_id", "case_hosp_code", "hosp_name", "hosp_type", "govt_hosp_type", "hospital_district",
        "hospital_state", "case_status", "case_status_name", "flg_type", "flag_name", "flg_status",
        "flag_status_name", "crt_usr", "lst_upd_usr", "active_yn", "amount", "crt_dt", "lst_upd_dt",
        flag_committee(F.col("hospital_state"), F.col("flag_status_name"), F.col("amount"), home_state)
        .alias("committee"))


def grievance_and_flag_routing(spark: SparkSession, source, home_state: str = HOME_STATE) -> DataFrame:
    """Grievances and flagged cases stacked: record type and id, case,
    hospital, category, status, amount, creation time and committee."""
    g = grievance_routing(spark, source, home_state=home_state).select(
        F.lit("Grievance").alias("record_type"), F.col("gr_seq_id").alias("record_id"), "case_id", "hosp_id",
        "hosp_name", "hospital_district", "hospital_state", F.col("gr_nature_name").alias("category"),
        F.col("gr_status_name").alias("status_name"), F.col("amount_of_moneycollected").alias("amount"), "crt_dt",
        "committee")
    f = flagged_case_routing(spark, source, home_state=home_state).select(
        F.lit("Flag").alias("record_type"), F.col("flg_id").alias("record_id"), "case_id",
        F.col("case_hosp_code").alias("hosp_id"), "hosp_name", "hospital_district", "hospital_state",
        F.col("flag_name").alias("category"), F.col("flag_status_name").alias("status_name"), "amount", "crt_dt",
        "committee")
    return g.unionByName(f)
