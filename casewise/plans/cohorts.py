"""Case cohorts and registers: oncology, deliveries, government hospitals,
scheme eras, placeholder cards, district comparisons and case labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import (age_band, amount_band, amount_band_table, band_by_upper, day_in_period,
                                fiscal_quarter, fiscal_year, month_label, month_start, on_or_after_day,
                                short_month_label)
from casewise.functions.calendar import as_timestamp
from casewise.operators.measures import approved_amount, turnaround
from casewise.operators.activity import milestones
from casewise.operators.latest import current_version
from casewise.operators.locations import district_and_state
from casewise.operators.status import acted, flag_cases, keep_cases, reached_group
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy, sql_list
from casewise.sources import warehouse


def _approved(t) -> DataFrame:
    return reached_group(t, R.APPROVED_GROUP)


_APPROVED_SQL = ("SELECT DISTINCT a.case_id FROM case_audit a JOIN status_groups g "
                 "ON g.status_id = a.act_id AND g.group_id = 'CD17'")


def _lines_or_null(df: DataFrame, t) -> DataFrame:
    return df.join(t.case_lines.select("case_id", "surgery_code"), "case_id", "left")


# ---------------------------------------------------------------- oncology

def _cancer_cases(t, since) -> DataFrame:
    return t.cases.filter(F.col("cs_dis_main_code").isin(R.CANCER_SPECIALITIES)
                          & (F.col("cs_dt_pre_auth") > as_timestamp(since)) & (F.col("pck_appv_amt") > 0))


def cancer_cases(spark: SparkSession, source, since: str = "2020-02-01 00:00:00") -> DataFrame:
    """Oncology cases forwarded after ``since`` with a positive approved amount."""
    t = warehouse(spark, source)
    cases = _cancer_cases(t, since).select("case_id", "cs_dis_main_code", "case_hosp_code", "case_patient_no",
                                           "cs_dt_pre_auth", "pck_appv_amt")
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "hosp_name")
    pat = t.patients.select(F.col("patient_id").alias("case_patient_no"),
                            F.col("district_code").alias("patient_district"))
    return cases.join(hosp, "case_hosp_code", "left").join(pat, "case_patient_no", "left").select(
        "case_id", "cs_dis_main_code", "case_hosp_code", "hosp_name", "patient_district", "cs_dt_pre_auth",
        "pck_appv_amt", fiscal_year("cs_dt_pre_auth").alias("forwarded_fy"))


_CANCER_FILTER_SQL = ("c.cs_dis_main_code IN ('S11', 'S12', 'S13') AND c.cs_dt_pre_auth > TIMESTAMP '2020-02-01' "
                      "AND c.pck_appv_amt > 0")
CANCER_CASES_SQL = f"""
SELECT c.case_id, c.cs_dis_main_code, c.case_hosp_code, h.hosp_name, p.district_code AS patient_district,
       c.cs_dt_pre_auth, c.pck_appv_amt, {sql_fy('c.cs_dt_pre_auth')} AS forwarded_fy
FROM cases c LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code
LEFT JOIN patients p ON p.patient_id = c.case_patient_no
WHERE {_CANCER_FILTER_SQL}
"""


def cancer_claim_hours(spark: SparkSession, source, since: str = "2020-02-01 00:00:00") -> DataFrame:
    """Oncology cases per line with hours from claim submission to the latest
    trust-doctor (CD1181) and executive-officer (CD1185) claim actions."""
    t = warehouse(spark, source)
    cases = _cancer_cases(t, since).select("case_id", "clm_sub_dt")
    acts = t.case_audit.filter(F.col("act_id").isin(R.ACT_TRUST_DOCTOR_CLAIM, R.ACT_EXEC_OFFICER_CLAIM)).select(
        "case_id", "act_id", "crt_dt")
    times = milestones(keep_cases(acts, cases.select("case_id")),
                       [("ctd_dt", R.ACT_TRUST_DOCTOR_CLAIM), ("eo_dt", R.ACT_EXEC_OFFICER_CLAIM)]).drop("n_actions")
    out = _lines_or_null(cases, t).join(times, "case_id", "left")
    out = turnaround(out, "clm_sub_dt", "ctd_dt", "ctd_hours", None)
    out = turnaround(out, "clm_sub_dt", "eo_dt", "eo_hours", None)
    return out.select("case_id", "surgery_code", "clm_sub_dt", "ctd_dt", "eo_dt", "ctd_hours", "eo_hours")


CANCER_CLAIM_HOURS_SQL = f"""
WITH m AS (SELECT case_id, max(crt_dt) FILTER (WHERE act_id = 'CD1181') AS ctd_dt,
                  max(crt_dt) FILTER (WHERE act_id = 'CD1185') AS eo_dt
           FROM case_audit WHERE act_id IN ('CD1181', 'CD1185') GROUP BY case_id)
SELECT c.case_id, l.surgery_code, c.clm_sub_dt, m.ctd_dt, m.eo_dt,
       date_diff('hour', c.clm_sub_dt, m.ctd_dt) AS ctd_hours, date_diff('hour', c.clm_sub_dt, m.eo_dt) AS eo_hours
FROM cases c LEFT JOIN case_lines l ON l.case_id = c.case_id LEFT JOIN m ON m.case_id = c.case_id
WHERE {_CANCER_FILTER_SQL}
"""


# ---------------------------------------------------------------- government hospitals and deliveries

def govt_hospital_preauths(spark: SparkSession, source) -> DataFrame:
    """Decided preauths at government hospitals with decision month and label."""
    t = warehouse(spark, source)
    hosp = t.hospitals.filter(F.col("hosp_type") == "G").select(F.col("hosp_id").alias("case_hosp_code"),
                                                                  "hosp_name", "govt_hosp_type")
    cases = t.cases.filter(F.col("cs_apprv_rej_dt").isNotNull()).select("case_id", "case_hosp_code",
                                                                        "cs_apprv_rej_dt", "pck_appv_amt")
    return cases.join(hosp, "case_hosp_code").select(
        "case_id", "case_hosp_code", "hosp_name", "govt_hosp_type", month_start("cs_apprv_rej_dt").alias(
            "decision_month"), short_month_label("cs_apprv_rej_dt").alias("month_label"), "pck_appv_amt")


GOVT_HOSPITAL_PREAUTHS_SQL = """
SELECT c.case_id, c.case_hosp_code, h.hosp_name, h.govt_hosp_type,
       CAST(date_trunc('month', c.cs_apprv_rej_dt) AS DATE) AS decision_month,
       strftime(c.cs_apprv_rej_dt, '%b-%y') AS month_label, c.pck_appv_amt
FROM cases c JOIN hospitals h ON h.hosp_id = c.case_hosp_code AND h.hosp_type = 'G'
WHERE c.cs_apprv_rej_dt IS NOT NULL
"""


def govt_hospital_deliveries(spark: SparkSession, source, since: str = "2014-04-01",
                             codes: Sequence[str] = tuple(R.GOVT_DELIVERY_CODES)) -> DataFrame:
    """Delivery lines at government hospitals since a date, flagged approved
    and allowance-released."""
    t = warehouse(spark, source)
    hosp = t.hospitals.filter(F.col("hosp_type") == "G").select(F.col("hosp_id").alias("case_hosp_code"))
    cases = t.cases.filter(on_or_after_day("case_regn_date", since)).select("case_id", "case_hosp_code").join(
        hosp, "case_hosp_code", "left_semi")
    lines = t.case_lines.filter(F.col("surgery_code").isin(list(codes))).select("case_id", "surgery_code")
    rows = cases.join(lines, "case_id")
    rows = flag_cases(rows, _approved(t), "approved")
    rows = flag_cases(rows, acted(t, [R.ALLOWANCE_PAID]), "allowance_released")
    return rows.select("case_id", "surgery_code", "case_hosp_code", "approved", "allowance_released")


GOVT_HOSPITAL_DELIVERIES_SQL = f"""
SELECT c.case_id, l.surgery_code, c.case_hosp_code,
       CAST(CASE WHEN c.case_id IN ({_APPROVED_SQL}) THEN 1 ELSE 0 END AS INTEGER) AS approved,
       CAST(CASE WHEN c.case_id IN (SELECT case_id FROM case_audit WHERE act_id = 'CD1002') THEN 1 ELSE 0 END
            AS INTEGER) AS allowance_released
FROM cases c JOIN hospitals h ON h.hosp_id = c.case_hosp_code AND h.hosp_type = 'G'
JOIN case_lines l ON l.case_id = c.case_id AND l.surgery_code IN ('S4.1.5', 'S4.1.6')
WHERE c.case_regn_date >= TIMESTAMP '2014-04-01'
"""

DELIVERY_FISCAL_YEARS = ("FY23-24", "FY24-25")


def _fy_bounds(labels: Sequence[str]) -> list[tuple[str, str]]:
    out = []
    for label in labels:
        start = 2000 + int(label[2:4])
        out.append((f"{start}-04-01 00:00:00", f"{start + 1}-04-01 00:00:00"))
    return out


def delivery_cases(spark: SparkSession, source, caesarean_codes: Sequence[str] = tuple(R.CAESAREAN_CODES),
                   normal_codes: Sequence[str] = tuple(R.NORMAL_CODES),
                   fiscal_years: Sequence[str] = DELIVERY_FISCAL_YEARS) -> DataFrame:
    """Delivery lines of cases whose preauth was raised in the given fiscal
    years, classed caesarean or normal by procedure code."""
    t = warehouse(spark, source)
    in_years = None
    for lo, hi in _fy_bounds(fiscal_years):
        cond = (F.col("cs_preauth_dt") >= as_timestamp(lo)) & (F.col("cs_preauth_dt") < as_timestamp(hi))
        in_years = cond if in_years is None else in_years | cond
    cases = t.cases.filter(in_years).select("case_id", "cs_preauth_dt", "case_hosp_code")
    codes = list(caesarean_codes) + list(normal_codes)
    lines = t.case_lines.filter(F.col("surgery_code").isin(codes)).select("case_id", "surgery_code")
    kind = F.when(F.col("surgery_code").isin(list(caesarean_codes)), "Caesarean").when(
        F.col("surgery_code").isin(list(normal_codes)), "Normal")
    return cases.join(lines, "case_id").select("case_id", "surgery_code", kind.alias("delivery_type"),
                                               fiscal_year("cs_preauth_dt").alias("fiscal_year"), "case_hosp_code")


DELIVERY_CASES_SQL = f"""
SELECT c.case_id, l.surgery_code,
       CASE WHEN l.surgery_code IN ({sql_list(R.CAESAREAN_CODES)}) THEN 'Caesarean' ELSE 'Normal' END AS delivery_type,
       {sql_fy('c.cs_preauth_dt')} AS fiscal_year, c.case_hosp_code
FROM cases c JOIN case_lines l ON l.case_id = c.case_id
WHERE l.surgery_code IN ({sql_list(R.CAESAREAN_CODES + R.NORMAL_CODES)})
  AND {sql_fy('c.cs_preauth_dt')} IN ({sql_list(DELIVERY_FISCAL_YEARS)})
"""


# ---------------------------------------------------------------- scheme eras and cards

def bifurcation_case_era(spark: SparkSession, source, scheme: str = "CD501",
                         split_from: str = "2013-12-05", split_day: str = "2014-06-01") -> DataFrame:
    """Scheme cases classed before or after the state bifurcation by registration date."""
    t = warehouse(spark, source)
    d = F.col("case_regn_date")
    era = F.when((d >= as_timestamp(f"{split_from} 00:00:00")) & (d < as_timestamp(f"{split_day} 00:00:00")),
                 "Before Bifurcation").when(d >= as_timestamp(f"{split_day} 00:00:00"), "After Bifurcation")
    return t.cases.filter(F.col("patient_scheme") == scheme).select("case_id", "case_regn_date", era.alias("era"))


BIFURCATION_CASE_ERA_SQL = """
SELECT case_id, case_regn_date,
  CASE WHEN case_regn_date >= TIMESTAMP '2013-12-05' AND case_regn_date < TIMESTAMP '2014-06-01' THEN 'Before Bifurcation'
       WHEN case_regn_date >= TIMESTAMP '2014-06-01' THEN 'After Bifurcation' END AS era
FROM cases WHERE patient_scheme = 'CD501'
"""


def placeholder_card_approved_cases(spark: SparkSession, source, marker: str = "CMCO") -> DataFrame:
    """Approved cases of patients whose card holds the placeholder text, with
    the trust amount or else the package amount."""
    t = warehouse(spark, source)
    pats = t.patients.filter(F.col("ration_card_no").contains(marker)).select(
        F.col("patient_id").alias("case_patient_no"), "ration_card_no")
    cases = keep_cases(t.cases.select("case_id", "case_patient_no", "case_trust_aprv_amt", "tot_pckg_amt",
                                      "cs_apprv_rej_dt"), _approved(t))
    return cases.join(pats, "case_patient_no").select(
        "case_id", "ration_card_no", F.coalesce("case_trust_aprv_amt", "tot_pckg_amt").alias("approved_amount"),
        fiscal_year("cs_apprv_rej_dt").alias("decision_fy"))


PLACEHOLDER_CARD_APPROVED_CASES_SQL = f"""
SELECT c.case_id, p.ration_card_no, coalesce(c.case_trust_aprv_amt, c.tot_pckg_amt) AS approved_amount,
       {sql_fy('c.cs_apprv_rej_dt')} AS decision_fy
FROM cases c JOIN patients p ON p.patient_id = c.case_patient_no
WHERE strpos(p.ration_card_no, 'CMCO') > 0 AND c.case_id IN ({_APPROVED_SQL})
"""


# ---------------------------------------------------------------- district comparisons and amounts

def hospital_vs_patient_district(spark: SparkSession, source, after: str = "2023-04-01") -> DataFrame:
    """Cases currently in the approved group and decided on a day after
    ``after``, per line, with hospital district beside patient district."""
    t = warehouse(spark, source)
    next_day = (dt.date.fromisoformat(after) + dt.timedelta(days=1)).isoformat()
    current = t.status_groups.filter(F.col("group_id") == R.APPROVED_GROUP).select(
        F.col("status_id").alias("case_status")).distinct()
    cases = (t.cases.filter(F.col("cs_apprv_rej_dt") >= as_timestamp(f"{next_day} 00:00:00"))
             .select("case_id", "case_status", "case_hosp_code", "case_patient_no", "tot_pckg_amt",
                     "case_ceo_aprv_amt", "case_trust_aprv_amt")
             .join(current, "case_status", "left_semi"))
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), F.col("dist_id").alias("hosp_district"))
    pat = t.patients.select(F.col("patient_id").alias("case_patient_no"),
                            F.col("district_code").alias("patient_district"), "age")
    rows = _lines_or_null(cases, t).join(hosp, "case_hosp_code", "left").join(pat, "case_patient_no", "left")
    same = F.when(F.col("hosp_district") == F.col("patient_district"), "Y").otherwise("N")
    return rows.select("case_id", "surgery_code", "hosp_district", "patient_district", same.alias("same_district"),
                       age_band("age", 100).alias("age_band"), approved_amount().alias("approved_amt"))


def _sql_age_band(col: str, top: int) -> str:
    parts = [f"WHEN {col} <= 5 THEN '0-5'"]
    lo = 6
    while lo + 4 <= top:
        parts.append(f"WHEN {col} <= {lo + 4} THEN '{lo}-{lo + 4}'")
        lo += 5
    parts.append(f"WHEN {col} IS NOT NULL THEN 'Above {top}'")
    return "CASE " + " ".join(parts) + " END"


_UTILISED_SQL = ("CASE WHEN c.tot_pckg_amt > 450000 THEN c.case_ceo_aprv_amt "
                 "WHEN c.tot_pckg_amt <= 450000 THEN c.case_trust_aprv_amt END")

HOSPITAL_VS_PATIENT_DISTRICT_SQL = f"""
SELECT c.case_id, l.surgery_code, h.dist_id AS hosp_district, p.district_code AS patient_district,
       CASE WHEN h.dist_id = p.district_code THEN 'Y' ELSE 'N' END AS same_district,
       {_sql_age_band('p.age', 100)} AS age_band, {_UTILISED_SQL} AS approved_amt
FROM cases c LEFT JOIN case_lines l ON l.case_id = c.case_id
LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code LEFT JOIN patients p ON p.patient_id = c.case_patient_no
WHERE c.case_status IN (SELECT status_id FROM status_groups WHERE group_id = 'CD17')
  AND CAST(c.cs_apprv_rej_dt AS DATE) > DATE '2023-04-01'
"""


def benefit_overview(spark: SparkSession, source, since: str = "2023-04-01") -> DataFrame:
    """Approved cases decided since a date: utilised amount chosen by package
    size, patient district and mandal, decision month and its label."""
    t = warehouse(spark, source)
    cases = keep_cases(t.cases.filter(on_or_after_day("cs_apprv_rej_dt", since)).select(
        "case_id", "case_patient_no", "cs_apprv_rej_dt", "tot_pckg_amt", "case_ceo_aprv_amt", "case_trust_aprv_amt"),
        _approved(t))
    pat = t.patients.select(F.col("patient_id").alias("case_patient_no"), "district_code", "mandal_code")
    return cases.join(pat, "case_patient_no", "left").select(
        "case_id", "district_code", "mandal_code", approved_amount().alias("utilised_amt"),
        month_start("cs_apprv_rej_dt").alias("decision_month"),
        short_month_label("cs_apprv_rej_dt").alias("month_label"))


BENEFIT_OVERVIEW_SQL = f"""
SELECT c.case_id, p.district_code, p.mandal_code, {_UTILISED_SQL} AS utilised_amt,
       CAST(date_trunc('month', c.cs_apprv_rej_dt) AS DATE) AS decision_month,
       strftime(c.cs_apprv_rej_dt, '%b-%y') AS month_label
FROM cases c LEFT JOIN patients p ON p.patient_id = c.case_patient_no
WHERE c.cs_apprv_rej_dt >= TIMESTAMP '2023-04-01' AND c.case_id IN ({_APPROVED_SQL})
"""


def approved_amount_bands(spark: SparkSession, source) -> DataFrame:
    """Cases per approved-amount band (all twelve bands, empty ones with zero)."""
    t = warehouse(spark, source)
    counts = (t.cases.filter(F.col("pck_appv_amt").isNotNull())
              .groupBy(amount_band("pck_appv_amt").alias("amount_band")).agg(F.count(F.lit(1)).alias("cases")))
    spine = spark.createDataFrame(amount_band_table(), "amount_band string, slno int")
    return spine.join(counts, "amount_band", "left").select(
        "amount_band", "slno", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases")).orderBy("slno")


def _sql_amount_band(col: str) -> str:
    parts = [f"WHEN {col} < 50000 THEN 'Below 50000'", f"WHEN {col} <= 100000 THEN '50001-100000'"]
    for lo in range(100000, 500000, 50000):
        parts.append(f"WHEN {col} <= {lo + 50000} THEN '{lo + 1}-{lo + 50000}'")
    parts += [f"WHEN {col} <= 1000000 THEN '500001-1000000'", f"WHEN {col} IS NOT NULL THEN 'Above 1000000'"]
    return "CASE " + " ".join(parts) + " END"


APPROVED_AMOUNT_BANDS_SQL = f"""
WITH spine(amount_band, slno) AS (VALUES {", ".join(f"('{b}', {n})" for b, n in amount_band_table())}),
c AS (SELECT {_sql_amount_band('pck_appv_amt')} AS amount_band, count(*) AS n FROM cases
      WHERE pck_appv_amt IS NOT NULL GROUP BY 1)
SELECT s.amount_band, CAST(s.slno AS INTEGER) AS slno, CAST(coalesce(c.n, 0) AS BIGINT) AS cases
FROM spine s LEFT JOIN c ON c.amount_band = s.amount_band ORDER BY s.slno
"""


def fiscal_period_labels(spark: SparkSession, source) -> DataFrame:
    """Every case's registration with fiscal year, fiscal quarter and month label."""
    t = warehouse(spark, source)
    d = "case_regn_date"
    return t.cases.select("case_id", fiscal_year(d).alias("fiscal_year"), fiscal_quarter(d).alias("fiscal_quarter"),
                          month_label(d).alias("month_label"))


FISCAL_PERIOD_LABELS_SQL = f"""
SELECT case_id, {sql_fy('case_regn_date')} AS fiscal_year,
       CASE WHEN month(case_regn_date) BETWEEN 4 AND 6 THEN 'Q1' WHEN month(case_regn_date) BETWEEN 7 AND 9 THEN 'Q2'
            WHEN month(case_regn_date) BETWEEN 10 AND 12 THEN 'Q3' WHEN month(case_regn_date) BETWEEN 1 AND 3 THEN 'Q4'
       END AS fiscal_quarter,
       lpad(CAST(month(case_regn_date) AS VARCHAR), 2, '0') || ' ( ' || strftime(case_regn_date, '%B') || ' )'
         AS month_label
FROM cases
"""


def case_feature_summary(spark: SparkSession, source) -> DataFrame:
    """One row per case with demographics, hospital type, the sorted procedure
    list, approved flag, fiscal years and amounts: a feature table."""
    t = warehouse(spark, source)
    cases = t.cases.select("case_id", "case_patient_no", "case_hosp_code", "cs_dis_main_code", "case_regn_date",
                           "cs_apprv_rej_dt", "pck_appv_amt", "cs_cl_amount")
    procs = t.case_lines.groupBy("case_id").agg(
        F.array_join(F.array_sort(F.collect_list("surgery_code")), ",").alias("procedure_list"))
    pat = t.patients.select(F.col("patient_id").alias("case_patient_no"), "age", "gender", "district_code")
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "hosp_type")
    rows = (cases.join(pat, "case_patient_no", "left").join(hosp, "case_hosp_code", "left")
            .join(procs, "case_id", "left"))
    rows = flag_cases(rows, _approved(t), "approved")
    return rows.select("case_id", "age", "gender", "district_code", "case_hosp_code", "hosp_type", "cs_dis_main_code",
                       "procedure_list", "approved", fiscal_year("case_regn_date").alias("regn_fy"),
                       fiscal_year("cs_apprv_rej_dt").alias("decision_fy"), "pck_appv_amt", "cs_cl_amount")


CASE_FEATURE_SUMMARY_SQL = f"""
WITH pl AS (SELECT case_id, string_agg(surgery_code, ',' ORDER BY surgery_code) AS procedure_list
            FROM case_lines GROUP BY case_id)
SELECT c.case_id, p.age, p.gender, p.district_code, c.case_hosp_code, h.hosp_type, c.cs_dis_main_code,
       pl.procedure_list, CAST(CASE WHEN c.case_id IN ({_APPROVED_SQL}) THEN 1 ELSE 0 END AS INTEGER) AS approved,
       {sql_fy('c.case_regn_date')} AS regn_fy, {sql_fy('c.cs_apprv_rej_dt')} AS decision_fy,
       c.pck_appv_amt, c.cs_cl_amount
FROM cases c LEFT JOIN patients p ON p.patient_id = c.case_patient_no
LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code LEFT JOIN pl ON pl.case_id = c.case_id
"""


# Image-guided radiotherapy procedure codes of the radiation oncology
# speciality (S13), for narrowing the radiotherapy register.
IGRT_PROCEDURES = ["MR008A", "MR008B", "MR008C", "MR009A", "MR009B", "MR009C", "MR011A", "S13.6.1"]
RADIOTHERAPY_SPECIALITY = "S13"


def padded_age_band(age) -> Column:
    """'0-5', '06-10', '11-15', ... '91-95', then '>95'; a NULL age stays NULL."""
    bands: list[tuple[float | None, str]] = [(5, "0-5")]
    bands += [(lo + 4, f"{lo:02d}-{lo + 4}") for lo in range(6, 95, 5)]
    bands.append((None, ">95"))
    return band_by_upper(age, bands)


def radiotherapy_cases(spark: SparkSession, source, first_day: str = "2019-06-01", last_day: str = "2024-03-15",
                       speciality: str = RADIOTHERAPY_SPECIALITY,
                       procedures: Sequence[str] | None = None) -> DataFrame:
    """Radiation oncology cases decided in a period, per procedure line, with
    the patient's card, health id, age band and gender, the hospital and the
    current catalogue name of the procedure. ``procedures`` narrows the lines
    to a code list (e.g. ``IGRT_PROCEDURES``); by default every procedure of
    the speciality is kept."""
    t = warehouse(spark, source)
    cases = t.cases.filter((F.col("cs_dis_main_code") == speciality)
                           & day_in_period("cs_apprv_rej_dt", first_day, last_day)).select(
        "case_id", "case_hosp_code", "case_patient_no", "case_status", "cs_preauth_dt", "cs_apprv_rej_dt",
        "cs_surg_dt", "cs_dis_dt", "cs_cl_amount")
    lines = t.case_lines.select("case_id", "surgery_code", "dis_main_code")
    if procedures is not None:
        lines = lines.filter(F.col("surgery_code").isin(list(procedures)))
    catalogue = current_version(t.procedures, tiebreak="surgery_sk").select(
        F.col("surgery_id").alias("surgery_code"), "surgery_desc")
    patients = t.patients.select(F.col("patient_id").alias("case_patient_no"), "ration_card_no", "uhidvalue", "age",
                                 F.when(F.col("gender") == "F", "Female").when(F.col("gender") == "M", "Male")
                                 .alias("gender"))
    hospitals = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "hosp_name")
    rows = (cases.join(lines, "case_id").join(patients, "case_patient_no").join(hospitals, "case_hosp_code")
            .join(catalogue, "surgery_code"))
    return rows.select("case_id", "ration_card_no", "uhidvalue", "age", padded_age_band("age").alias("age_band"),
                       "gender", "surgery_code", "surgery_desc", "dis_main_code", "case_hosp_code", "hosp_name",
                       "case_patient_no", "case_status", "cs_preauth_dt", "cs_apprv_rej_dt", "cs_surg_dt",
                       "cs_dis_dt", "cs_cl_amount")


def _sql_padded_age_band(col: str) -> str:
    parts = [f"WHEN {col} <= 5 THEN '0-5'"]
    parts += [f"WHEN {col} <= {lo + 4} THEN '{lo:02d}-{lo + 4}'" for lo in range(6, 95, 5)]
    parts.append(f"WHEN {col} IS NOT NULL THEN '>95'")
    return "CASE " + " ".join(parts) + " END"


RADIOTHERAPY_CASES_SQL = f"""
SELECT c.case_id, p.ration_card_no, p.uhidvalue, p.age, {_sql_padded_age_band('p.age')} AS age_band,
       CASE p.gender WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' END AS gender,
       l.surgery_code, v.surgery_desc, l.dis_main_code, c.case_hosp_code, h.hosp_name, c.case_patient_no,
       c.case_status, c.cs_preauth_dt, c.cs_apprv_rej_dt, c.cs_surg_dt, c.cs_dis_dt, c.cs_cl_amount
FROM cases c JOIN case_lines l ON l.case_id = c.case_id
JOIN patients p ON p.patient_id = c.case_patient_no JOIN hospitals h ON h.hosp_id = c.case_hosp_code
JOIN (SELECT surgery_id, surgery_desc FROM (
        SELECT *, row_number() OVER (PARTITION BY surgery_id ORDER BY cr_dt DESC, surgery_sk DESC) AS r
        FROM procedures) WHERE r = 1) v ON v.surgery_id = l.surgery_code
WHERE c.cs_dis_main_code = 'S13' AND CAST(c.cs_apprv_rej_dt AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2024-03-15'
"""


# Statuses of rejected cases: rejected after field feedback (whose patient
# district may come from the discharge follow-up), rejected on scrutiny, and
# rejected claim.
REJECTION_STATUSES = ["CDFD354", "CDSC354", "CD0489"]
FEEDBACK_REJECTION = "CDFD354"


def rejected_case_districts(spark: SparkSession, source, discharges: DataFrame | None = None,
                            transfers: DataFrame | None = None) -> DataFrame:
    """Rejected cases with hospital district and state beside the patient's.

    For rejections after field feedback the patient district is the one the
    discharge follow-up ended in (the transfer's district when the patient
    was transferred, else the discharge record's), with its state found by
    name among district-level locations; without those records, and for the
    other statuses, it is the registered district of the patient."""
    t = warehouse(spark, source)
    cases = t.cases.filter(F.col("case_status").isin(REJECTION_STATUSES)).select(
        "case_id", "case_hosp_code", "case_patient_no", "case_status", F.col("lst_upd_dt").alias("status_date"),
        F.col("clm_sub_dt").alias("claim_submitted_date"), F.col("cs_surg_dt").alias("surgery_date"),
        F.col("cs_dis_dt").alias("discharge_date"))
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "hosp_name", F.col("dist_id").alias("_hd"))
    hosp_geo = district_and_state(t.locations, "_hd", "hosp_district", "hosp_state")
    patients = t.patients.select(F.col("patient_id").alias("case_patient_no"), "ration_card_no", "uhidvalue",
                                 F.col("district_code").alias("_pd"))
    pat_geo = district_and_state(t.locations, "_pd", "registered_district", "registered_state")
    rows = (cases.join(hosp, "case_hosp_code").join(hosp_geo, "_hd", "left")
            .join(patients, "case_patient_no", "left").join(pat_geo, "_pd", "left"))
    district, state = F.col("registered_district"), F.col("registered_state")
    if discharges is not None:
        followed = discharges.select("case_id", F.col("patient_district").alias("_dis_district"))
        if transfers is not None:
            names = t.locations.select(F.col("loc_id").alias("district_id"), F.col("loc_name").alias("_tr_district"))
            moved = transfers.select("case_id", "district_id").join(names, "district_id", "left").select(
                "case_id", F.lit(True).alias("_moved"), "_tr_district")
            followed = followed.join(moved, "case_id", "left")
        else:
            followed = followed.withColumn("_moved", F.lit(None).cast("boolean")).withColumn(
                "_tr_district", F.lit(None).cast("string"))
        final = F.when(F.col("_moved").isNotNull(), F.col("_tr_district")).otherwise(F.col("_dis_district"))
        followed = followed.select("case_id", final.alias("_final_district"))
        level = t.locations.filter(F.col("loc_hdr_id") == "LH6").groupBy(F.col("loc_name").alias("_final_district")) \
            .agg(F.min("loc_parnt_id").alias("_fs"))
        states = t.locations.select(F.col("loc_id").alias("_fs"), F.col("loc_name").alias("_final_state"))
        followed = followed.join(level, "_final_district", "left").join(states, "_fs", "left")
        rows = rows.join(followed, "case_id", "left")
        use = (F.col("case_status") == FEEDBACK_REJECTION) & F.col("_final_district").isNotNull()
        district = F.when(use, F.col("_final_district")).otherwise(district)
        state = F.when(use, F.col("_final_state")).otherwise(state)
    return rows.select("case_id", F.col("case_hosp_code").alias("hosp_id"), "hosp_name", "hosp_district",
                       "hosp_state", "case_status", "status_date", "claim_submitted_date", "surgery_date",
                       "discharge_date", F.col("case_patient_no").alias("patient_id"), "ration_card_no", "uhidvalue",
                       district.alias("patient_district"), state.alias("patient_state"))


REJECTED_CASE_DISTRICTS_SQL = """
SELECT c.case_id, c.case_hosp_code AS hosp_id, h.hosp_name, hd.loc_name AS hosp_district, hs.loc_name AS hosp_state,
       c.case_status, c.lst_upd_dt AS status_date, c.clm_sub_dt AS claim_submitted_date, c.cs_surg_dt AS surgery_date,
       c.cs_dis_dt AS discharge_date, c.case_patient_no AS patient_id, p.ration_card_no, p.uhidvalue,
       pd.loc_name AS patient_district, ps.loc_name AS patient_state
FROM cases c JOIN hospitals h ON h.hosp_id = c.case_hosp_code
LEFT JOIN locations hd ON hd.loc_id = h.dist_id LEFT JOIN locations hs ON hs.loc_id = hd.loc_parnt_id
LEFT JOIN patients p ON p.patient_id = c.case_patient_no
LEFT JOIN locations pd ON pd.loc_id = p.district_code LEFT JOIN locations ps ON ps.loc_id = pd.loc_parnt_id
WHERE c.case_status IN ('CDFD354', 'CDSC354', 'CD0489')
"""
