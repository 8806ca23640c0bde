"""Turnaround reports: hours and days between two milestones of a case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import day_in_period, fiscal_quarter, fiscal_year, full_name, on_or_after_day
from casewise.operators.latest import current_version
from casewise.operators.locations import district_and_state
from casewise.operators.measures import turnaround
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy
from casewise.sources import warehouse


def _actions(t, act_id: str) -> DataFrame:
    return t.case_audit.filter(F.col("act_id") == act_id).select("case_id", "act_by", "crt_dt")


def verification_to_decision_time(spark: SparkSession, source, period_start: str = R.PERIOD_START,
                                  period_end: str = R.PERIOD_END) -> DataFrame:
    """Days from each executive verification (CD771) to the preauth decision,
    for cases decided in the period."""
    t = warehouse(spark, source)
    cases = t.cases.filter(day_in_period("cs_apprv_rej_dt", period_start, period_end)).select(
        "case_id", "case_hosp_code", "cs_apprv_rej_dt")
    v = _actions(t, R.ACT_VERIFIED).withColumnRenamed("act_by", "verified_by").withColumnRenamed(
        "crt_dt", "verified_dt")
    out = turnaround(cases.join(v, "case_id"), "verified_dt", "cs_apprv_rej_dt")
    return out.select("case_id", "case_hosp_code", "verified_by", "verified_dt", "cs_apprv_rej_dt", "hours", "days")


VERIFICATION_TO_DECISION_TIME_SQL = f"""
SELECT c.case_id, c.case_hosp_code, a.act_by AS verified_by, a.crt_dt AS verified_dt, c.cs_apprv_rej_dt,
       date_diff('hour', a.crt_dt, c.cs_apprv_rej_dt) AS hours,
       date_diff('hour', a.crt_dt, c.cs_apprv_rej_dt) / 24.0 AS days
FROM cases c JOIN case_audit a ON a.case_id = c.case_id AND a.act_id = 'CD771'
WHERE CAST(c.cs_apprv_rej_dt AS DATE) BETWEEN DATE '{R.PERIOD_START}' AND DATE '{R.PERIOD_END}'
"""


def decision_to_discharge_time(spark: SparkSession, source, period_start: str = R.PERIOD_START,
                               period_end: str = R.PERIOD_END) -> DataFrame:
    """Days from preauth decision to discharge per procedure line, for cases
    discharged in the period, with the current catalogue description."""
    t = warehouse(spark, source)
    cases = t.cases.filter(day_in_period("cs_dis_dt", period_start, period_end)
                           & F.col("cs_apprv_rej_dt").isNotNull()).select("case_id", "cs_apprv_rej_dt", "cs_dis_dt")
    lines = t.case_lines.select("case_id", "surgery_code")
    versions = current_version(t.procedures.select("surgery_id", "surgery_desc", "cr_dt")).select(
        F.col("surgery_id").alias("surgery_code"), "surgery_desc")
    out = turnaround(cases.join(lines, "case_id").join(versions, "surgery_code", "left"), "cs_apprv_rej_dt",
                     "cs_dis_dt")
    return out.select("case_id", "surgery_code", "surgery_desc", "hours", "days")


DECISION_TO_DISCHARGE_TIME_SQL = f"""
WITH v AS (SELECT surgery_id, surgery_desc FROM (
  SELECT *, rank() OVER (PARTITION BY surgery_id ORDER BY cr_dt DESC) AS r FROM procedures) WHERE r = 1)
SELECT c.case_id, l.surgery_code, v.surgery_desc,
       date_diff('hour', c.cs_apprv_rej_dt, c.cs_dis_dt) AS hours,
       date_diff('hour', c.cs_apprv_rej_dt, c.cs_dis_dt) / 24.0 AS days
FROM cases c JOIN case_lines l ON l.case_id = c.case_id LEFT JOIN v ON v.surgery_id = l.surgery_code
WHERE CAST(c.cs_dis_dt AS DATE) BETWEEN DATE '{R.PERIOD_START}' AND DATE '{R.PERIOD_END}'
  AND c.cs_apprv_rej_dt IS NOT NULL
"""


def raised_to_forwarded_time(spark: SparkSession, source, since: str = "2023-04-01") -> DataFrame:
    """Hours and days from a preauth being raised to each forwarding (CD76),
    with the forwarding user's role; preauths not yet forwarded are kept."""
    t = warehouse(spark, source)
    cases = t.cases.filter(on_or_after_day("cs_preauth_dt", since)).select("case_id", "case_hosp_code",
                                                                          "cs_preauth_dt")
    fwd = _actions(t, R.ACT_FORWARDED).select("case_id", F.col("act_by").alias("forwarded_by"),
                                              F.col("crt_dt").alias("forwarded_dt"))
    users = t.staff_users.select(F.col("user_id").alias("forwarded_by"), F.col("user_role").alias("forwarder_role"))
    out = turnaround(cases.join(fwd, "case_id", "left").join(users, "forwarded_by", "left"), "cs_preauth_dt",
                     "forwarded_dt")
    return out.select("case_id", "case_hosp_code", "cs_preauth_dt", "forwarded_dt", "forwarded_by", "forwarder_role",
                      "hours", "days", fiscal_year("cs_preauth_dt").alias("raised_fy"),
                      fiscal_year("forwarded_dt").alias("forwarded_fy"))


RAISED_TO_FORWARDED_TIME_SQL = f"""
SELECT c.case_id, c.case_hosp_code, c.cs_preauth_dt, a.crt_dt AS forwarded_dt, a.act_by AS forwarded_by,
       u.user_role AS forwarder_role, date_diff('hour', c.cs_preauth_dt, a.crt_dt) AS hours,
       date_diff('hour', c.cs_preauth_dt, a.crt_dt) / 24.0 AS days,
       {sql_fy('c.cs_preauth_dt')} AS raised_fy, {sql_fy('a.crt_dt')} AS forwarded_fy
FROM cases c LEFT JOIN case_audit a ON a.case_id = c.case_id AND a.act_id = 'CD76'
LEFT JOIN staff_users u ON u.user_id = a.act_by
WHERE c.cs_preauth_dt >= TIMESTAMP '2023-04-01 00:00:00'
"""


def forwarded_to_verified_time(spark: SparkSession, source, period_start: str = R.PERIOD_START,
                               period_end: str = R.PERIOD_END) -> DataFrame:
    """Days from forwarding to each executive verification, credited to the
    user who registered the patient, for cases decided in the period."""
    t = warehouse(spark, source)
    cases = t.cases.filter(day_in_period("cs_apprv_rej_dt", period_start, period_end)).select(
        "case_id", "case_patient_no", "cs_dt_pre_auth")
    v = _actions(t, R.ACT_VERIFIED).select("case_id", F.col("crt_dt").alias("verified_dt"))
    reg = t.patients.select(F.col("patient_id").alias("case_patient_no"), F.col("crt_usr").alias("registered_by"))
    out = turnaround(cases.join(v, "case_id").join(reg, "case_patient_no", "left"), "cs_dt_pre_auth", "verified_dt")
    return out.select("case_id", "registered_by", "cs_dt_pre_auth", "verified_dt", "hours", "days",
                      fiscal_year("cs_dt_pre_auth").alias("fiscal_year"))


FORWARDED_TO_VERIFIED_TIME_SQL = f"""
SELECT c.case_id, p.crt_usr AS registered_by, c.cs_dt_pre_auth, a.crt_dt AS verified_dt,
       date_diff('hour', c.cs_dt_pre_auth, a.crt_dt) AS hours,
       date_diff('hour', c.cs_dt_pre_auth, a.crt_dt) / 24.0 AS days, {sql_fy('c.cs_dt_pre_auth')} AS fiscal_year
FROM cases c JOIN case_audit a ON a.case_id = c.case_id AND a.act_id = 'CD771'
LEFT JOIN patients p ON p.patient_id = c.case_patient_no
WHERE CAST(c.cs_apprv_rej_dt AS DATE) BETWEEN DATE '{R.PERIOD_START}' AND DATE '{R.PERIOD_END}'
"""


def registration_to_decision_time(spark: SparkSession, source, period_start: str = R.PERIOD_START,
                                  period_end: str = R.PERIOD_END) -> DataFrame:
    """Days from case registration to preauth decision, for cases decided in the period."""
    t = warehouse(spark, source)
    cases = t.cases.filter(day_in_period("cs_apprv_rej_dt", period_start, period_end)).select(
        "case_id", "case_regn_date", "cs_apprv_rej_dt")
    return turnaround(cases, "case_regn_date", "cs_apprv_rej_dt")


REGISTRATION_TO_DECISION_TIME_SQL = f"""
SELECT case_id, case_regn_date, cs_apprv_rej_dt, date_diff('hour', case_regn_date, cs_apprv_rej_dt) AS hours,
       date_diff('hour', case_regn_date, cs_apprv_rej_dt) / 24.0 AS days
FROM cases WHERE CAST(cs_apprv_rej_dt AS DATE) BETWEEN DATE '{R.PERIOD_START}' AND DATE '{R.PERIOD_END}'
"""


def registration_to_raise_time(spark: SparkSession, source, period_start: str = R.PERIOD_START,
                               period_end: str = R.PERIOD_END) -> DataFrame:
    """Days from case registration to the preauth being raised, for preauths raised in the period."""
    t = warehouse(spark, source)
    cases = t.cases.filter(day_in_period("cs_preauth_dt", period_start, period_end)).select(
        "case_id", "case_regn_date", "cs_preauth_dt")
    return turnaround(cases, "case_regn_date", "cs_preauth_dt")


REGISTRATION_TO_RAISE_TIME_SQL = f"""
SELECT case_id, case_regn_date, cs_preauth_dt, date_diff('hour', case_regn_date, cs_preauth_dt) AS hours,
       date_diff('hour', case_regn_date, cs_preauth_dt) / 24.0 AS days
FROM cases WHERE CAST(cs_preauth_dt AS DATE) BETWEEN DATE '{R.PERIOD_START}' AND DATE '{R.PERIOD_END}'
"""


def forwarding_delay_details(spark: SparkSession, source, since: str = "2023-04-01") -> DataFrame:
    """Preauths forwarded on or after a day (raised and forwarded dates both
    known), one row per forwarding action (CD76) with the forwarding user's
    code, role, name and gender, the hospital's type, district and state,
    the speciality, fiscal year and quarter of both dates, and the hours and
    days from raising to forwarding."""
    t = warehouse(spark, source)
    cases = t.cases.filter(on_or_after_day("cs_dt_pre_auth", since) & F.col("cs_preauth_dt").isNotNull()).select(
        "case_id", "case_hosp_code", "cs_dis_main_code", "cs_preauth_dt", "cs_dt_pre_auth")
    fwd = _actions(t, R.ACT_FORWARDED).select("case_id", F.col("act_by").alias("user_id"))
    users = t.staff_users.select("user_id", "new_emp_code", "user_role",
                                 full_name("first_name", "last_name").alias("user_name"),
                                 F.when(F.col("gender") == "M", "Male").when(F.col("gender") == "F", "Female")
                                 .alias("user_gender"))
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "hosp_name", "govt_hosp_type",
                              F.when(F.col("hosp_type") == "C", "Corporate")
                              .when(F.col("hosp_type") == "G", "Government").alias("hosp_type"),
                              F.col("dist_id").alias("_hd"))
    geo = district_and_state(t.locations, "_hd", "hospital_district", "hospital_state")
    rows = (cases.join(fwd, "case_id", "left").join(users, "user_id", "left")
            .join(hosp, "case_hosp_code", "left").join(geo, "_hd", "left"))
    rows = turnaround(rows, "cs_preauth_dt", "cs_dt_pre_auth")
    return rows.select(
        "case_id", "case_hosp_code", "hosp_name", "hospital_district", "hospital_state", "hosp_type",
        "govt_hosp_type", F.col("cs_dis_main_code").alias("speciality_code"), "user_id", "new_emp_code",
        "user_role", "user_name", "user_gender", F.col("cs_preauth_dt").alias("raised_date"),
        fiscal_year("cs_preauth_dt").alias("raised_fy"), fiscal_quarter("cs_preauth_dt").alias("raised_quarter"),
        F.col("cs_dt_pre_auth").alias("forwarded_date"), fiscal_year("cs_dt_pre_auth").alias("forwarded_fy"),
        fiscal_quarter("cs_dt_pre_auth").alias("forwarded_quarter"), "hours", "days")


def _sql_quarter(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN 'Q' || CAST(((month({c}) + 8) % 12) // 3 + 1 AS VARCHAR) END"


FORWARDING_DELAY_DETAILS_SQL = f"""
SELECT c.case_id, c.case_hosp_code, h.hosp_name, d.loc_name AS hospital_district, s.loc_name AS hospital_state,
       CASE h.hosp_type WHEN 'C' THEN 'Corporate' WHEN 'G' THEN 'Government' END AS hosp_type, h.govt_hosp_type,
       c.cs_dis_main_code AS speciality_code, a.act_by AS user_id, u.new_emp_code, u.user_role,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') END
         AS user_name,
       CASE u.gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS user_gender,
       c.cs_preauth_dt AS raised_date, {sql_fy('c.cs_preauth_dt')} AS raised_fy,
       {_sql_quarter('c.cs_preauth_dt')} AS raised_quarter, c.cs_dt_pre_auth AS forwarded_date,
       {sql_fy('c.cs_dt_pre_auth')} AS forwarded_fy, {_sql_quarter('c.cs_dt_pre_auth')} AS forwarded_quarter,
       date_diff('hour', c.cs_preauth_dt, c.cs_dt_pre_auth) AS hours,
       date_diff('hour', c.cs_preauth_dt, c.cs_dt_pre_auth) / 24.0 AS days
FROM cases c LEFT JOIN case_audit a ON a.case_id = c.case_id AND a.act_id = 'CD76'
LEFT JOIN staff_users u ON u.user_id = a.act_by LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code
LEFT JOIN locations d ON d.loc_id = h.dist_id LEFT JOIN locations s ON s.loc_id = d.loc_parnt_id
WHERE c.cs_dt_pre_auth >= TIMESTAMP '2023-04-01 00:00:00' AND c.cs_preauth_dt IS NOT NULL
"""
