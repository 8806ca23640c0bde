"""Reviewer and staff activity over the action log.

The log is the largest table and one automated account performs about a
tenth of it; every report here filters the log first (pushed into the scan),
joins the small user table by size-checked broadcast (Spark's automatic
threshold, with sort-merge beyond it) and aggregates with partial
aggregation, so the busy account never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions import fiscal_quarter, fiscal_year, full_name, numeric_suffix, on_or_after_day
from casewise.functions.calendar import as_timestamp, previous_day_bounds
from casewise.operators.activity import milestones
from casewise.operators.latest import latest_per_key
from casewise.operators.locations import district_and_state
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy, sql_list
from casewise.sources import warehouse


def _daily_activity(spark, source, as_of, roles) -> DataFrame:
    t = warehouse(spark, source)
    lo, hi = previous_day_bounds(as_of)
    acts = t.case_audit.filter((F.col("crt_dt") >= as_timestamp(lo)) & (F.col("crt_dt") < as_timestamp(hi))).select(
        "case_id", "act_id", "act_by", "crt_dt")
    users = t.staff_users.filter(F.col("user_role").isin(list(roles))).select(
        F.col("user_id").alias("act_by"), full_name("first_name", "last_name").alias("user_name"), "user_role")
    return acts.join(users, "act_by").select("case_id", "act_id", "act_by", "user_name", "user_role", "crt_dt")


def trust_doctor_daily_activity(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's logged actions by trust doctors (PTD, CTD) and joint executive officers."""
    return _daily_activity(spark, source, as_of, R.TRUST_DOCTOR_ROLES)


def executive_daily_activity(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's logged actions by preauth, claim and follow-up executives and the audit desk."""
    return _daily_activity(spark, source, as_of, R.EXECUTIVE_ROLES)


def _daily_sql(roles) -> str:
    lo, hi = previous_day_bounds(R.DEFAULT_AS_OF)
    return f"""
SELECT a.case_id, a.act_id, a.act_by, coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS user_name,
       u.user_role, a.crt_dt
FROM case_audit a JOIN staff_users u ON u.user_id = a.act_by
WHERE u.user_role IN ({sql_list(roles)}) AND a.crt_dt >= TIMESTAMP '{lo}' AND a.crt_dt < TIMESTAMP '{hi}'
"""


TRUST_DOCTOR_DAILY_ACTIVITY_SQL = _daily_sql(R.TRUST_DOCTOR_ROLES)
EXECUTIVE_DAILY_ACTIVITY_SQL = _daily_sql(R.EXECUTIVE_ROLES)


def reviewer_latest_actions(spark: SparkSession, source) -> DataFrame:
    """Per case and reviewer role, the latest actions by reviewers of that role (ties kept)."""
    t = warehouse(spark, source)
    users = t.staff_users.filter(F.col("user_role").isin(R.REVIEWER_ROLES)).select(
        F.col("user_id").alias("act_by"), F.col("user_role").alias("reviewer_role"))
    acts = t.case_audit.filter(F.col("crt_dt").isNotNull()).select("case_id", "act_id", "act_by", "crt_dt").join(
        users, "act_by")
    latest = latest_per_key(acts, ["case_id", "reviewer_role"], [F.col("crt_dt").desc()], keep_ties=True)
    return latest.select("case_id", "reviewer_role", "act_id", "act_by", "crt_dt").distinct().withColumn(
        "fiscal_year", fiscal_year("crt_dt"))


REVIEWER_LATEST_ACTIONS_SQL = f"""
WITH a AS (
  SELECT a.case_id, u.user_role AS reviewer_role, a.act_id, a.act_by, a.crt_dt,
         rank() OVER (PARTITION BY a.case_id, u.user_role ORDER BY a.crt_dt DESC) AS r
  FROM case_audit a JOIN staff_users u ON u.user_id = a.act_by
  WHERE u.user_role IN ({sql_list(R.REVIEWER_ROLES)}) AND a.crt_dt IS NOT NULL)
SELECT DISTINCT case_id, reviewer_role, act_id, act_by, crt_dt, {sql_fy('crt_dt')} AS fiscal_year FROM a WHERE r = 1
"""


def panel_doctor_performance(spark: SparkSession, source, since: str = "2024-03-01") -> DataFrame:
    """Actions of government panel doctors since a date (idle doctors kept),
    with an old/new flag from the number in the employee code."""
    t = warehouse(spark, source)
    doctors = t.staff_users.filter(F.col("user_role") == "GPD").select("user_id", "new_emp_code")
    # Reduce the log to the doctors' actions first (a join against the small
    # doctor list), then keep idle doctors with a left join to that result.
    acts = (t.case_audit.filter(on_or_after_day("crt_dt", since))
            .select(F.col("act_by").alias("user_id"), "case_id", "act_id", "crt_dt")
            .join(doctors.select("user_id"), "user_id"))
    code_no = numeric_suffix("new_emp_code", 6)
    return doctors.join(acts, "user_id", "left").select(
        "user_id", "new_emp_code", code_no.alias("code_no"),
        F.when(code_no < 1000, "old").when(code_no >= 1000, "new").alias("doctor_era"),
        "case_id", "act_id", "crt_dt")


PANEL_DOCTOR_PERFORMANCE_SQL = """
WITH d AS (SELECT user_id, new_emp_code, TRY_CAST(substr(new_emp_code, 6) AS INTEGER) AS code_no
           FROM staff_users WHERE user_role = 'GPD')
SELECT d.user_id, d.new_emp_code, d.code_no,
       CASE WHEN code_no < 1000 THEN 'old' WHEN code_no >= 1000 THEN 'new' END AS doctor_era,
       a.case_id, a.act_id, a.crt_dt
FROM d LEFT JOIN case_audit a ON a.act_by = d.user_id AND a.crt_dt >= TIMESTAMP '2024-03-01 00:00:00'
"""


_MILESTONES = [("forwarded_dt", R.ACT_FORWARDED), ("verified_dt", R.ACT_VERIFIED), ("approved_dt", R.ACT_APPROVED),
               ("discharge_dt", R.ACT_DISCHARGED), ("claim_submitted_dt", R.ACT_CLAIM_SUBMITTED),
               ("claim_paid_dt", R.ACT_CLAIM_PAID)]


def case_milestones(spark: SparkSession, source) -> DataFrame:
    """One row per logged case with the latest time of each key action."""
    t = warehouse(spark, source)
    return milestones(t.case_audit.select("case_id", "act_id", "crt_dt"), _MILESTONES)


CASE_MILESTONES_SQL = "SELECT case_id, " + ", ".join(
    f"max(crt_dt) FILTER (WHERE act_id = '{code}') AS {name}" for name, code in _MILESTONES
) + ", count(*) AS n_actions FROM case_audit GROUP BY case_id"


def late_action_arrivals(spark: SparkSession, source, delay_hours: float = 24) -> DataFrame:
    """Per arrival day, the logged actions that reached the warehouse more than
    ``delay_hours`` after they happened, and the worst delay in hours."""
    t = warehouse(spark, source)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("crt_dt"), F.col("load_dt"))
    late = (t.case_audit.select("crt_dt", "load_dt").withColumn("_us", delay_us)
            .filter(F.col("_us") > F.lit(int(delay_hours * 3600 * 1_000_000))))
    return late.groupBy(F.to_date("load_dt").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("late_rows"), (F.max("_us") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


LATE_ACTION_ARRIVALS_SQL = """
SELECT CAST(load_dt AS DATE) AS arrival_day, count(*) AS late_rows,
       CAST(max(epoch_us(load_dt) - epoch_us(crt_dt)) AS DOUBLE) / 3600000000.0 AS max_delay_hours
FROM case_audit WHERE epoch_us(load_dt) - epoch_us(crt_dt) > 24 * 3600000000
GROUP BY 1
"""


def onbed_action_latest(spark: SparkSession, source, since: str = "2022-04-01",
                        actions=tuple(R.ONBED_ACTIONS)) -> DataFrame:
    """For cases registered since a date: the latest occurrence of each listed
    action (ties kept), per procedure line, with the hospital's bed strength."""
    t = warehouse(spark, source)
    cases = t.cases.filter(on_or_after_day("case_regn_date", since)).select("case_id", "case_hosp_code")
    acts = (t.case_audit.filter(F.col("act_id").isin(list(actions))).select("case_id", "act_id", "act_by", "crt_dt")
            .join(cases.select("case_id"), "case_id", "left_semi"))
    latest = latest_per_key(acts, ["case_id", "act_id"], [F.col("crt_dt").desc()], keep_ties=True).distinct()
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "bed_strength")
    rows = (latest.join(cases, "case_id").join(t.case_lines.select("case_id", "surgery_code"), "case_id", "left")
            .join(hosp, "case_hosp_code", "left"))
    return rows.select("case_id", "act_id", "act_by", "crt_dt", "surgery_code", "bed_strength")


ONBED_ACTION_LATEST_SQL = f"""
WITH a AS (SELECT DISTINCT case_id, act_id, act_by, crt_dt FROM (
             SELECT a.*, rank() OVER (PARTITION BY a.case_id, a.act_id ORDER BY a.crt_dt DESC) AS r
             FROM case_audit a JOIN cases c ON c.case_id = a.case_id
             WHERE c.case_regn_date >= TIMESTAMP '2022-04-01' AND a.act_id IN ({sql_list(R.ONBED_ACTIONS)}))
           WHERE r = 1)
SELECT a.case_id, a.act_id, a.act_by, a.crt_dt, l.surgery_code, h.bed_strength
FROM a JOIN cases c ON c.case_id = a.case_id LEFT JOIN case_lines l ON l.case_id = a.case_id
LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code
"""


# Action codes of panel and trust doctors' reviews of claims and of preauths.
CLAIM_REVIEW_CODES = ["CD121", "CD120", "CD1181", "CD1182", "CD119", "CD20053", "CD1184"]
PREAUTH_REVIEW_CODES = ["CD3017", "CD304", "CD3018", "CD302", "CD303"]
REVIEWER_ACTION_ROLES = ["PPD", "PTD", "CPD", "CTD", "GPD"]


def reviewer_mappings(case_audit: DataFrame, cases: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per reviewer, the sorted comma lists of hospitals and specialities of
    the cases the reviewer has acted on (whole log). Distinct pairs are formed
    first (partial aggregation), so a reviewer's list is bounded by the number
    of hospitals and specialities, whatever the reviewer's volume."""
    acted = (case_audit.select(F.col("act_by").alias("user_id"), "case_id")
             .join(reviewers.select("user_id"), "user_id", "left_semi")
             .join(cases.select("case_id", "case_hosp_code", "cs_dis_main_code"), "case_id"))
    hosp = (acted.select("user_id", "case_hosp_code").distinct().groupBy("user_id")
            .agg(F.array_join(F.array_sort(F.collect_list("case_hosp_code")), ",").alias("mapped_hospitals")))
    spec = (acted.filter(F.col("cs_dis_main_code").isNotNull()).select("user_id", "cs_dis_main_code").distinct()
            .groupBy("user_id")
            .agg(F.array_join(F.array_sort(F.collect_list("cs_dis_main_code")), ",").alias("mapped_specialities")))
    return hosp.join(spec, "user_id", "full")


def reviewer_action_log(spark: SparkSession, source, since: str = "2024-03-01",
                        claim_codes: list[str] = CLAIM_REVIEW_CODES,
                        preauth_codes: list[str] = PREAUTH_REVIEW_CODES) -> DataFrame:
    """Claim and preauth review actions of panel and trust doctors since a
    date, with the case's hospital and speciality and a copy number for
    repeated actions. A reviewer's mapped hospitals and specialities stand once,
    on the reviewer's latest action, as the lists can be very long."""
    t = warehouse(spark, source)
    reviewers = t.staff_users.filter(F.col("user_role").isin(REVIEWER_ACTION_ROLES)).select(
        "user_id", full_name("first_name", "last_name").alias("reviewer_name"), "user_role")
    codes = [*claim_codes, *preauth_codes]
    acts = (t.case_audit.filter(on_or_after_day("crt_dt", since) & F.col("act_id").isin(codes))
            .select(F.col("act_by").alias("user_id"), "case_id", "act_id", "crt_dt", "act_order", "load_dt")
            .join(reviewers, "user_id"))
    cases = t.cases.select("case_id", "case_hosp_code", "cs_dis_main_code")
    hospitals = t.hospitals.select(
        F.col("hosp_id").alias("case_hosp_code"), "hosp_name", F.col("dist_id").alias("hosp_district_id"),
        F.when(F.col("hosp_type") == "C", "Corporate").when(F.col("hosp_type") == "G", "Government")
        .alias("hospital_type"), "govt_hosp_type")
    geo = district_and_state(t.locations, "hosp_district_id", "hospital_district", "hospital_state")
    copy_no = F.row_number().over(Window.partitionBy("user_id", "case_id", "act_id", "crt_dt")
                                  .orderBy("act_order", "load_dt"))
    rows = (acts.join(cases, "case_id", "left").join(hospitals, "case_hosp_code", "left")
            .join(geo, "hosp_district_id", "left")
            .withColumn("copy_no", copy_no))
    action = F.struct("crt_dt", "case_id", "act_id")
    lists = (acts.groupBy("user_id").agg(F.max(action).alias("_latest"))
             .join(reviewer_mappings(t.case_audit, t.cases, reviewers), "user_id", "left")
             .select(F.col("user_id").alias("_user"), "_latest", "mapped_hospitals", "mapped_specialities"))
    rows = rows.join(lists, (F.col("user_id") == F.col("_user")) & (F.col("copy_no") == 1)
                     & (F.col("crt_dt") == F.col("_latest.crt_dt")) & (F.col("case_id") == F.col("_latest.case_id"))
                     & (F.col("act_id") == F.col("_latest.act_id")), "left")
    return rows.select(
        F.col("user_id").alias("reviewer_id"), "reviewer_name", "user_role", "case_id", "act_id",
        F.when(F.col("act_id").isin(claim_codes), "Claim").otherwise("Preauth").alias("action_type"),
        F.col("crt_dt").alias("action_taken_date"), fiscal_year("crt_dt").alias("action_fy"),
        F.col("cs_dis_main_code").alias("case_speciality_code"), "case_hosp_code", "hosp_name",
        "hospital_district", "hospital_state", "hospital_type", "govt_hosp_type", "copy_no", "mapped_hospitals",
        "mapped_specialities")


REVIEWER_ACTION_LOG_SQL = f"""
WITH r AS (SELECT user_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS reviewer_name, user_role
           FROM staff_users WHERE user_role IN ({sql_list(REVIEWER_ACTION_ROLES)})),
acted AS (SELECT a.act_by AS user_id, c.case_hosp_code, c.cs_dis_main_code
          FROM case_audit a JOIN cases c ON c.case_id = a.case_id WHERE a.act_by IN (SELECT user_id FROM r)),
m AS (SELECT coalesce(h.user_id, s.user_id) AS user_id, h.mapped_hospitals, s.mapped_specialities
      FROM (SELECT user_id, string_agg(DISTINCT case_hosp_code, ',' ORDER BY case_hosp_code) AS mapped_hospitals
            FROM acted GROUP BY user_id) h
      FULL JOIN (SELECT user_id, string_agg(DISTINCT cs_dis_main_code, ',' ORDER BY cs_dis_main_code)
                          AS mapped_specialities
                 FROM acted WHERE cs_dis_main_code IS NOT NULL GROUP BY user_id) s ON s.user_id = h.user_id)
SELECT x.* EXCLUDE (mapped_hospitals, mapped_specialities, latest),
       CASE WHEN latest = 1 THEN mapped_hospitals END AS mapped_hospitals,
       CASE WHEN latest = 1 THEN mapped_specialities END AS mapped_specialities
FROM (
SELECT a.act_by AS reviewer_id, r.reviewer_name, r.user_role, a.case_id, a.act_id,
       CASE WHEN a.act_id IN ({sql_list(CLAIM_REVIEW_CODES)}) THEN 'Claim' ELSE 'Preauth' END AS action_type,
       a.crt_dt AS action_taken_date, {sql_fy('a.crt_dt')} AS action_fy,
       c.cs_dis_main_code AS case_speciality_code, c.case_hosp_code, h.hosp_name, d.loc_name AS hospital_district,
       s.loc_name AS hospital_state,
       CASE h.hosp_type WHEN 'C' THEN 'Corporate' WHEN 'G' THEN 'Government' END AS hospital_type, h.govt_hosp_type,
       m.mapped_hospitals, m.mapped_specialities,
       CAST(row_number() OVER (PARTITION BY a.act_by, a.case_id, a.act_id, a.crt_dt ORDER BY a.act_order, a.load_dt)
            AS INTEGER) AS copy_no,
       row_number() OVER (PARTITION BY a.act_by ORDER BY a.crt_dt DESC, a.case_id DESC, a.act_id DESC, a.act_order,
                                                         a.load_dt) AS latest
FROM case_audit a JOIN r ON r.user_id = a.act_by
LEFT JOIN cases c ON c.case_id = a.case_id LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code
LEFT JOIN locations d ON d.loc_id = h.dist_id LEFT JOIN locations s ON s.loc_id = d.loc_parnt_id
LEFT JOIN m ON m.user_id = a.act_by
WHERE a.crt_dt >= TIMESTAMP '2024-03-01 00:00:00'
  AND a.act_id IN ({sql_list(CLAIM_REVIEW_CODES + PREAUTH_REVIEW_CODES)})) x
"""


# Action codes of panel doctors (PPD, CPD) and trust doctors (PTD, CTD) in the review of preauths and claims.
REVIEW_ROLE_ACTIONS = {
    "PPD": ["CD210", "CD2058", "CD205", "CD2059"],
    "PTD": ["CD10", "CD8", "CD801", "CD9"],
    "CPD": ["CD1213", "CD1212", "CD44", "CD42", "CD43", "CD482"],
    "CTD": ["CD119", "CD13", "CD14", "CD149", "CD15", "CD45", "CD46", "CD47", "CD471", "CD480", "CD481", "CD483", "CD484",
            "CD53", "CD54", "CD55"],
}


def reviewer_latest_by_action(spark: SparkSession, source) -> DataFrame:
    """For every case, the latest action of each action code of panel and trust
    doctors (ties kept), with the role that the code belongs to, the case's
    scheme and the fiscal year and quarter of the action."""
    t = warehouse(spark, source)
    role = F.lit(None).cast("string")
    for name, codes in REVIEW_ROLE_ACTIONS.items():
        role = F.when(F.col("act_id").isin(codes), name).otherwise(role)
    acts = (t.case_audit.filter(F.col("act_id").isin([c for codes in REVIEW_ROLE_ACTIONS.values() for c in codes]))
            .select("case_id", "act_id", "act_by", "crt_dt"))
    latest = latest_per_key(acts, ["case_id", "act_id"], [F.col("crt_dt").desc()], keep_ties=True).distinct()
    quarter = F.concat(F.lit("Q"), F.quarter(F.add_months("crt_dt", -3)).cast("string"))
    return latest.join(t.cases.select("case_id", "patient_scheme"), "case_id").select(
        role.alias("reviewer_role"), "case_id", "act_id", "act_by", "crt_dt", "patient_scheme",
        fiscal_year("crt_dt").alias("fiscal_year"), quarter.alias("quarter"))


_ROLE_CASES = " ".join(f"WHEN act_id IN ({sql_list(codes)}) THEN '{role}'" for role, codes in REVIEW_ROLE_ACTIONS.items())
REVIEWER_LATEST_BY_ACTION_SQL = f"""
SELECT DISTINCT a.reviewer_role, a.case_id, a.act_id, a.act_by, a.crt_dt, c.patient_scheme,
       {sql_fy('a.crt_dt')} AS fiscal_year, 'Q' || quarter(a.crt_dt - INTERVAL 3 MONTH) AS quarter
FROM (SELECT *, rank() OVER (PARTITION BY case_id, act_id ORDER BY crt_dt DESC) AS r
      FROM (SELECT *, CASE {_ROLE_CASES} END AS reviewer_role FROM case_audit) WHERE reviewer_role IS NOT NULL) a
JOIN cases c ON c.case_id = a.case_id WHERE a.r = 1
"""


# Executive actions: preauth executive (PEX) and claim executive (CEX) codes
# of the case log, and the follow-up executive (FEX) code of the follow-up log.
PEX_ACTIONS = ["CD204", "CD2041"]
CEX_ACTIONS = ["CD420", "CD360", "CD1326", "CD41"]
FEX_ACTION = "CD64"
# Follow-up trust doctor actions of the follow-up log.
FOLLOWUP_TRUST_DOCTOR_ACTIONS = ["CD65", "CD66", "CD67"]


def _scheme_label(c: str = "patient_scheme"):
    return F.when(F.col(c) == "CD501", "EHS").otherwise("WJHS")


def executive_action_indicators(spark: SparkSession, source, followup_audit: DataFrame | None = None) -> DataFrame:
    """Distinct executive actions on cases with 0/1 indicators of preauth,
    claim and follow-up executive work, the scheme and the fiscal period.
    Follow-up executive actions come from ``followup_audit`` when given (the
    case is the part of the follow-up id before '/')."""
    t = warehouse(spark, source)
    cases = t.cases.select("case_id", "patient_scheme")
    users = t.staff_users.select(F.col("user_id").alias("act_by"), full_name("first_name", "last_name")
                                 .alias("executive_name"))
    acts = (t.case_audit.filter(F.col("act_id").isin(PEX_ACTIONS + CEX_ACTIONS))
            .select("case_id", "act_id", "act_by", "crt_dt").distinct()
            .withColumns({"is_pex_action": F.col("act_id").isin(PEX_ACTIONS).cast("int"),
                          "is_cex_action": F.col("act_id").isin(CEX_ACTIONS).cast("int"),
                          "is_fex_action": F.lit(0)}))
    if followup_audit is not None:
        fex = (followup_audit.filter(F.col("act_id") == FEX_ACTION)
               .select(F.substring_index("case_followup_id", "/", 1).alias("case_id"), "case_followup_id",
                       "act_order", "act_id", "act_by", "crt_dt").distinct()
               .select("case_id", "act_id", "act_by", "crt_dt")
               .withColumns({"is_pex_action": F.lit(0), "is_cex_action": F.lit(0), "is_fex_action": F.lit(1)}))
        acts = acts.unionByName(fex)
    rows = acts.join(cases, "case_id").join(users, "act_by", "left")
    return rows.select(F.col("act_by").alias("executive_id"), "executive_name", "act_id",
                       F.col("crt_dt").alias("action_taken_date"), "case_id",
                       _scheme_label().alias("patient_scheme"), "is_pex_action", "is_cex_action", "is_fex_action",
                       fiscal_year("crt_dt").alias("action_fy"), fiscal_quarter("crt_dt").alias("action_quarter"))


EXECUTIVE_ACTION_INDICATORS_SQL = f"""
SELECT a.act_by AS executive_id,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') END
         AS executive_name,
       a.act_id, a.crt_dt AS action_taken_date, a.case_id,
       CASE WHEN c.patient_scheme = 'CD501' THEN 'EHS' ELSE 'WJHS' END AS patient_scheme,
       CAST(a.act_id IN ({sql_list(PEX_ACTIONS)}) AS INTEGER) AS is_pex_action,
       CAST(a.act_id IN ({sql_list(CEX_ACTIONS)}) AS INTEGER) AS is_cex_action, 0 AS is_fex_action,
       {sql_fy('a.crt_dt')} AS action_fy,
       CASE WHEN a.crt_dt IS NOT NULL THEN 'Q' || CAST(((month(a.crt_dt) + 8) % 12) // 3 + 1 AS VARCHAR) END
         AS action_quarter
FROM (SELECT DISTINCT case_id, act_id, act_by, crt_dt FROM case_audit
      WHERE act_id IN ({sql_list(PEX_ACTIONS + CEX_ACTIONS)})) a
JOIN cases c ON c.case_id = a.case_id LEFT JOIN staff_users u ON u.user_id = a.act_by
"""


def followup_trust_doctor_actions(spark: SparkSession, source) -> DataFrame:
    """Latest action of each follow-up trust-doctor code per follow-up (ties
    kept, repeats folded), with the doctor, scheme and fiscal period."""
    t = warehouse(spark, source)
    log = (t.followup_audit.filter(F.col("act_id").isin(FOLLOWUP_TRUST_DOCTOR_ACTIONS))
           .select("case_followup_id", F.substring_index("case_followup_id", "/", 1).alias("case_id"), "act_id",
                   "act_by", "crt_dt"))
    latest = latest_per_key(log, ["case_followup_id", "act_id"], [F.col("crt_dt").desc()], keep_ties=True).distinct()
    users = t.staff_users.select(F.col("user_id").alias("act_by"), full_name("first_name", "last_name")
                                 .alias("doctor_name"))
    rows = latest.join(t.cases.select("case_id", "patient_scheme"), "case_id").join(users, "act_by", "left")
    return rows.select("case_followup_id", F.col("act_by").alias("doctor_id"), "doctor_name", "act_id",
                       F.col("crt_dt").alias("action_taken_date"), _scheme_label().alias("patient_scheme"),
                       fiscal_year("crt_dt").alias("action_fy"), fiscal_quarter("crt_dt").alias("action_quarter"))


def discharge_facilitation(spark: SparkSession, source, checklist: DataFrame | None = None) -> DataFrame:
    """Discharged cases with the user(s) of the latest discharge action (ties
    kept), the hospital, the fiscal period of discharge and, when a claim
    checklist (case_id, pat_dis_ltr_yn, dis_photo_avail_yn) is given, 0/1
    flags for an uploaded discharge letter and an executive-verified photo."""
    t = warehouse(spark, source)
    cases = t.cases.filter(F.col("cs_dis_dt").isNotNull()).select("case_id", "case_hosp_code", "cs_dis_dt")
    acts = t.case_audit.filter(F.col("act_id") == R.ACT_DISCHARGED).select("case_id", "act_by", "crt_dt")
    latest = latest_per_key(acts, ["case_id"], [F.col("crt_dt").desc()], keep_ties=True).select(
        "case_id", "act_by").distinct()
    users = t.staff_users.select(F.col("user_id").alias("act_by"), F.col("new_emp_code").alias("staff_code"),
                                 full_name("first_name", "last_name").alias("staff_name"),
                                 F.when(F.col("gender") == "M", "Male").when(F.col("gender") == "F", "Female")
                                 .alias("staff_gender"))
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "hosp_name", F.col("dist_id").alias("_hd"))
    geo = district_and_state(t.locations, "_hd", "hospital_district", "hospital_state")
    rows = (cases.join(latest, "case_id").join(users, "act_by", "left").join(hosp, "case_hosp_code", "left")
            .join(geo, "_hd", "left"))
    if checklist is not None:
        flags = checklist.groupBy("case_id").agg(
            F.max((F.col("pat_dis_ltr_yn") == "Y").cast("int")).alias("is_discharge_letter_upload"),
            F.max((F.col("dis_photo_avail_yn") == "Y").cast("int")).alias("is_cex_verified"))
        rows = rows.join(flags, "case_id", "left").withColumns(
            {c: F.coalesce(F.col(c), F.lit(0)) for c in ("is_discharge_letter_upload", "is_cex_verified")})
    else:
        rows = rows.withColumns({c: F.lit(None).cast("int") for c in ("is_discharge_letter_upload",
                                                                      "is_cex_verified")})
    return rows.select("case_id", F.col("case_hosp_code").alias("hosp_id"), "hosp_name", "hospital_district",
                       "hospital_state", F.col("act_by").alias("user_id"), "staff_code", "staff_name", "staff_gender",
                       "is_discharge_letter_upload", "is_cex_verified", F.col("cs_dis_dt").alias("discharged_date"),
                       fiscal_year("cs_dis_dt").alias("discharged_fy"),
                       fiscal_quarter("cs_dis_dt").alias("discharged_quarter"))


DISCHARGE_FACILITATION_SQL = f"""
WITH l AS (SELECT DISTINCT case_id, act_by FROM (
             SELECT case_id, act_by, crt_dt, max(crt_dt) OVER (PARTITION BY case_id) AS top
             FROM case_audit WHERE act_id = '{R.ACT_DISCHARGED}') WHERE crt_dt = top)
SELECT c.case_id, c.case_hosp_code AS hosp_id, h.hosp_name, d.loc_name AS hospital_district,
       s.loc_name AS hospital_state, l.act_by AS user_id, u.new_emp_code AS staff_code,
       CASE WHEN u.user_id IS NOT NULL THEN coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') END
         AS staff_name,
       CASE u.gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS staff_gender,
       CAST(NULL AS INTEGER) AS is_discharge_letter_upload, CAST(NULL AS INTEGER) AS is_cex_verified,
       c.cs_dis_dt AS discharged_date, {sql_fy('c.cs_dis_dt')} AS discharged_fy,
       CASE WHEN c.cs_dis_dt IS NOT NULL THEN 'Q' || CAST(((month(c.cs_dis_dt) + 8) % 12) // 3 + 1 AS VARCHAR) END
         AS discharged_quarter
FROM cases c JOIN l ON l.case_id = c.case_id LEFT JOIN staff_users u ON u.user_id = l.act_by
LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code
LEFT JOIN locations d ON d.loc_id = h.dist_id LEFT JOIN locations s ON s.loc_id = d.loc_parnt_id
WHERE c.cs_dis_dt IS NOT NULL
"""
