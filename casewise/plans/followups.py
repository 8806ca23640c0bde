"""Follow-up claim reports: per-line details, stage counts and stage pivots.

A follow-up id is ``<case_id>/<n>``; n is the stage. Stage pivots are one
grouped aggregate of conditional values per case, never a self-join per
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions import fiscal_quarter, fiscal_year, key_child_number, key_parent
from casewise.operators.latest import current_version
from casewise.operators.locations import district_and_state, flatten_villages, resolve_codes
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy
from casewise.sources import warehouse

_STAGE_SQL = ("TRY_CAST(CASE WHEN strpos(case_followup_id, '/') > 0 "
              "THEN substr(case_followup_id, strpos(case_followup_id, '/') + 1) END AS INTEGER)")
_PARENT_SQL = ("CASE WHEN strpos(case_followup_id, '/') > 0 THEN split_part(case_followup_id, '/', 1) "
               "ELSE case_followup_id END")


def followup_claim_details(spark: SparkSession, source) -> DataFrame:
    """Follow-up claims per procedure line of their case with follow-up
    number, paid flag and, when paid, date and amount."""
    t = warehouse(spark, source)
    fu = t.followups.select("case_followup_id", "case_id", "followup_status", "claim_paid", "lst_upd_dt")
    rows = fu.join(t.case_lines.select("case_id", "surgery_code"), "case_id", "left")
    paid = F.col("followup_status") == R.FOLLOWUP_PAID
    w = Window.partitionBy("case_followup_id").orderBy(F.col("surgery_code").asc_nulls_first())
    return rows.select(
        "case_followup_id", "case_id", "surgery_code", key_child_number("case_followup_id").alias("followup_no"),
        F.when(paid, "Y").otherwise("N").alias("paid"), F.when(paid, F.col("lst_upd_dt")).alias("paid_dt"),
        F.when(paid, F.col("claim_paid")).alias("paid_amt"), F.row_number().over(w).alias("line_no"))


FOLLOWUP_CLAIM_DETAILS_SQL = f"""
SELECT f.case_followup_id, f.case_id, l.surgery_code, {_STAGE_SQL} AS followup_no,
       CASE WHEN f.followup_status = 'CD422' THEN 'Y' ELSE 'N' END AS paid,
       CASE WHEN f.followup_status = 'CD422' THEN f.lst_upd_dt END AS paid_dt,
       CASE WHEN f.followup_status = 'CD422' THEN f.claim_paid END AS paid_amt,
       CAST(row_number() OVER (PARTITION BY f.case_followup_id ORDER BY l.surgery_code) AS INTEGER) AS line_no
FROM followups f LEFT JOIN case_lines l ON l.case_id = f.case_id
"""


def _stage_counts(fu: DataFrame, key: str = "case_id") -> DataFrame:
    stage = key_child_number("case_followup_id")
    return fu.groupBy(key).agg(*[F.count_if(stage == n).alias(f"fu{n}") for n in range(1, 5)],
                               F.count(F.lit(1)).alias("total"))


def followup_stage_tracking(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Per case operated before 1 January of last year: follow-ups at stages 1-4 and in all."""
    t = warehouse(spark, source)
    cutoff = f"{int(str(as_of)[:4]) - 1}-01-01 00:00:00"
    cases = t.cases.filter(F.col("cs_surg_dt") < F.lit(cutoff).cast("timestamp_ntz")).select("case_id")
    fu = t.followups.select("case_id", "case_followup_id").join(cases, "case_id", "left_semi")
    return _stage_counts(fu)


FOLLOWUP_STAGE_TRACKING_SQL = f"""
SELECT f.case_id, count(*) FILTER (WHERE {_STAGE_SQL} = 1) AS fu1, count(*) FILTER (WHERE {_STAGE_SQL} = 2) AS fu2,
       count(*) FILTER (WHERE {_STAGE_SQL} = 3) AS fu3, count(*) FILTER (WHERE {_STAGE_SQL} = 4) AS fu4,
       count(*) AS total
FROM followups f JOIN cases c ON c.case_id = f.case_id
WHERE c.cs_surg_dt < TIMESTAMP '{int(R.DEFAULT_AS_OF[:4]) - 1}-01-01'
GROUP BY f.case_id
"""


def followup_case_claim_stages(spark: SparkSession, source) -> DataFrame:
    """Per case: status, paid flag, paid amount and status date of follow-up
    stages 1-4 (the latest follow-up of a stage), and the total paid."""
    t = warehouse(spark, source)
    fu = t.followups.select(key_parent("case_followup_id").alias("case_id"),
                            key_child_number("case_followup_id").alias("stage"),
                            "followup_status", "claim_paid", "lst_upd_dt").filter(F.col("stage").between(1, 4))
    rec = F.struct("lst_upd_dt", "followup_status", "claim_paid")
    g = fu.groupBy("case_id").agg(*[F.max(F.when(F.col("stage") == n, rec)).alias(f"_s{n}") for n in range(1, 5)])
    cols = ["case_id"]
    amts = []
    for n in range(1, 5):
        s = F.col(f"_s{n}")
        paid = s["followup_status"] == R.FOLLOWUP_PAID
        amt = F.when(paid, s["claim_paid"])
        amts.append(F.coalesce(amt, F.lit(0)))
        cols += [s["followup_status"].alias(f"status_{n}"),
                 F.when(s.isNotNull(), F.when(paid, 1).otherwise(0)).cast("int").alias(f"paid_{n}"),
                 amt.alias(f"amt_{n}"), s["lst_upd_dt"].alias(f"dt_{n}")]
    total = amts[0] + amts[1] + amts[2] + amts[3]
    return g.select(*cols, total.cast("decimal(28,2)").alias("total_paid"))


FOLLOWUP_CASE_CLAIM_STAGES_SQL = f"""
WITH f AS (SELECT {_PARENT_SQL} AS case_id, {_STAGE_SQL} AS stage, followup_status, claim_paid, lst_upd_dt
           FROM followups),
r AS (SELECT *, row_number() OVER (PARTITION BY case_id, stage ORDER BY lst_upd_dt DESC NULLS LAST,
                                   followup_status DESC NULLS LAST, claim_paid DESC NULLS LAST) AS k
      FROM f WHERE stage BETWEEN 1 AND 4),
s AS (SELECT case_id, stage, followup_status AS st,
             CAST(CASE WHEN followup_status = 'CD422' THEN 1 ELSE 0 END AS INTEGER) AS pd,
             CASE WHEN followup_status = 'CD422' THEN claim_paid END AS amt, lst_upd_dt AS dt FROM r WHERE k = 1)
SELECT c.case_id,
  {", ".join(f"s{n}.st AS status_{n}, s{n}.pd AS paid_{n}, s{n}.amt AS amt_{n}, s{n}.dt AS dt_{n}" for n in range(1, 5))},
  CAST({" + ".join(f"coalesce(s{n}.amt, 0)" for n in range(1, 5))} AS DECIMAL(28,2)) AS total_paid
FROM (SELECT DISTINCT case_id FROM s) c
{" ".join(f"LEFT JOIN s s{n} ON s{n}.case_id = c.case_id AND s{n}.stage = {n}" for n in range(1, 5))}
"""


def followup_tracking_wide(spark: SparkSession, source) -> DataFrame:
    """Wide case record per procedure line: follow-up counts for stages 1-4,
    patient geography (village to state, with the mandal fallback), hospital
    and fiscal periods of registration, surgery and discharge."""
    t = warehouse(spark, source)
    counts = _stage_counts(t.followups.select("case_id", "case_followup_id"))
    cases = t.cases.select("case_id", "case_patient_no", "case_hosp_code", "case_status", "cs_dis_main_code",
                           "case_regn_date", "cs_surg_dt", "cs_dis_dt").join(counts, "case_id")
    pats = t.patients.select(F.col("patient_id").alias("case_patient_no"), F.col("village_code").alias("village_id"))
    geo = flatten_villages(t.locations).select("village_id", "mandal_name", "district_name", "state_name")
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "hosp_name")
    rows = (cases.join(t.case_lines.select("case_id", "surgery_code"), "case_id", "left")
            .join(pats, "case_patient_no", "left").join(geo, "village_id", "left")
            .join(hosp, "case_hosp_code", "left"))
    return rows.select("case_id", "surgery_code", "case_patient_no", "case_hosp_code", "hosp_name", "case_status",
                       "cs_dis_main_code", "fu1", "fu2", "fu3", "fu4", "total", "village_id", "mandal_name",
                       "district_name", "state_name", fiscal_year("case_regn_date").alias("regn_fy"),
                       fiscal_year("cs_surg_dt").alias("surgery_fy"), fiscal_year("cs_dis_dt").alias("discharge_fy"))


FOLLOWUP_TRACKING_WIDE_SQL = f"""
WITH n AS (SELECT case_id, count(*) FILTER (WHERE {_STAGE_SQL} = 1) AS fu1,
                  count(*) FILTER (WHERE {_STAGE_SQL} = 2) AS fu2, count(*) FILTER (WHERE {_STAGE_SQL} = 3) AS fu3,
                  count(*) FILTER (WHERE {_STAGE_SQL} = 4) AS fu4, count(*) AS total FROM followups GROUP BY 1),
g AS (SELECT v.loc_id AS village_id, m.loc_name AS mandal_name, d.loc_name AS district_name, s.loc_name AS state_name
      FROM locations v LEFT JOIN locations m ON m.loc_id = coalesce(v.loc_parnt_id, v.old_loc_parnt_id)
      LEFT JOIN locations d ON d.loc_id = m.loc_parnt_id LEFT JOIN locations s ON s.loc_id = d.loc_parnt_id
      WHERE v.loc_hdr_id = 'LH8')
SELECT c.case_id, l.surgery_code, c.case_patient_no, c.case_hosp_code, h.hosp_name, c.case_status,
       c.cs_dis_main_code, n.fu1, n.fu2, n.fu3, n.fu4, n.total, p.village_code AS village_id, g.mandal_name,
       g.district_name, g.state_name, {sql_fy('c.case_regn_date')} AS regn_fy, {sql_fy('c.cs_surg_dt')} AS surgery_fy,
       {sql_fy('c.cs_dis_dt')} AS discharge_fy
FROM cases c JOIN n ON n.case_id = c.case_id LEFT JOIN case_lines l ON l.case_id = c.case_id
LEFT JOIN patients p ON p.patient_id = c.case_patient_no LEFT JOIN g ON g.village_id = p.village_code
LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code
"""


def followup_case_register(spark: SparkSession, source) -> DataFrame:
    """Every follow-up claim per active procedure line of its case, with the
    patient (geography falling back one level where a code does not
    resolve), the hospital, the case milestones, the follow-up's package,
    status and paid amount, and the fiscal year and quarter of registration."""
    t = warehouse(spark, source)
    fu = t.followups.select("case_followup_id", "case_id", F.col("claim_paid").alias("claim_paid_amount"),
                            F.col("followup_status").alias("followup_status_code"),
                            F.col("crt_dt").alias("followup_taken_date"),
                            F.col("actual_package").alias("followup_package_amount"))
    cases = t.cases.select("case_id", "case_no", "case_hosp_code", "case_patient_no", "case_status", "patient_scheme",
                           "case_regn_date", "lst_upd_dt", "cs_preauth_dt", "cs_apprv_rej_dt", "cs_surg_dt",
                           "cs_dis_dt", "clm_sub_dt")
    lines = (t.case_lines.filter(F.col("activeyn") == "Y")
             .select("case_id", F.col("dis_main_code").alias("speciality_code"),
                     F.col("surgery_code").alias("procedure_code"), F.col("icd_amt").alias("line_amount"),
                     F.col("crt_dt").alias("therapy_raised_date")).distinct())
    catalogue = current_version(t.procedures, tiebreak="surgery_sk").select(
        F.col("surgery_id").alias("procedure_code"), F.col("surgery_desc").alias("procedure_name"),
        F.col("surgery_amt").alias("therapy_defined_amount"))
    patients = t.patients.select(
        F.col("patient_id").alias("case_patient_no"), F.col("ration_card_no").alias("patient_card_no"),
        F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")).alias("patient_name"),
        F.when(F.col("patient_ipop") == "OP", "Out Patient").when(F.col("patient_ipop") == "IP", "In Patient")
        .otherwise(" ").alias("patient_ipop_type"), F.col("age").alias("patient_age"),
        F.when(F.col("gender") == "M", "Male").when(F.col("gender") == "F", "Female").otherwise("")
        .alias("patient_gender"), F.col("reg_hosp_date").alias("patient_reg_hosp_date"),
        F.col("village_code").alias("_village"), F.col("mandal_code").alias("_mandal"),
        F.col("district_code").alias("_district"))
    patients = resolve_codes(patients, t.locations, "_village", "_mandal", "_district", "patient_")
    hospitals = t.hospitals.select(
        F.col("hosp_id").alias("case_hosp_code"), F.col("hosp_name").alias("hospital_name"),
        F.when(F.col("hosp_type") == "C", "Corporate").when(F.col("hosp_type") == "G", "Government")
        .alias("hospital_type"), "govt_hosp_type", F.col("dist_id").alias("_hd"))
    hosp_geo = district_and_state(t.locations, "_hd", "hospital_district", "hospital_state")
    rows = (fu.join(cases, "case_id").join(lines, "case_id", "left").join(catalogue, "procedure_code", "left")
            .join(patients, "case_patient_no", "left").join(hospitals, "case_hosp_code", "left")
            .join(hosp_geo, "_hd", "left"))
    return rows.select(
        "case_followup_id", "case_id",
        F.when(F.col("patient_scheme") == "CD501", "EHS").otherwise("WJHS").alias("patient_scheme"), "case_no",
        "patient_card_no", "patient_name", F.col("case_patient_no").alias("patient_id"), "patient_ipop_type",
        "patient_age", "patient_gender", "patient_reg_hosp_date", "patient_mandal", "patient_district",
        "patient_state", F.col("case_hosp_code").alias("hospital_code"), "hospital_name", "hospital_type",
        "govt_hosp_type", "hospital_district", "hospital_state", "case_status",
        F.col("lst_upd_dt").alias("case_current_status_date"), "claim_paid_amount", "speciality_code",
        "procedure_code", "procedure_name", "therapy_raised_date", F.col("cs_preauth_dt").alias("therapy_initiated_date"),
        F.col("cs_apprv_rej_dt").alias("therapy_approved_date"), "therapy_defined_amount", "line_amount",
        F.col("cs_surg_dt").alias("surgery_date"), F.col("cs_dis_dt").alias("discharge_date"),
        F.col("clm_sub_dt").alias("claim_submitted_date"), "followup_taken_date", "followup_package_amount",
        "followup_status_code", fiscal_year("case_regn_date").alias("case_regn_fy"),
        fiscal_quarter("case_regn_date").alias("case_regn_quarter"))


FOLLOWUP_CASE_REGISTER_SQL = f"""
WITH loc AS (SELECT loc_id, loc_name, loc_parnt_id FROM locations),
pat AS (
  SELECT p.patient_id, p.ration_card_no, concat_ws(' ', trim(p.first_name), trim(p.last_name)) AS patient_name,
         CASE p.patient_ipop WHEN 'OP' THEN 'Out Patient' WHEN 'IP' THEN 'In Patient' ELSE ' ' END AS patient_ipop_type,
         p.age, CASE p.gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE '' END AS patient_gender,
         p.reg_hosp_date,
         CASE WHEN m.loc_name IS NOT NULL THEN m.loc_name WHEN v.loc_name IS NOT NULL THEN vp.loc_name END AS patient_mandal,
         CASE WHEN d.loc_name IS NOT NULL THEN d.loc_name WHEN m.loc_name IS NOT NULL THEN mp.loc_name END
           AS patient_district,
         dp.loc_name AS patient_state
  FROM patients p LEFT JOIN loc v ON v.loc_id = p.village_code LEFT JOIN loc vp ON vp.loc_id = v.loc_parnt_id
  LEFT JOIN loc m ON m.loc_id = p.mandal_code LEFT JOIN loc mp ON mp.loc_id = m.loc_parnt_id
  LEFT JOIN loc d ON d.loc_id = p.district_code LEFT JOIN loc dp ON dp.loc_id = d.loc_parnt_id),
lines AS (SELECT DISTINCT case_id, dis_main_code, surgery_code, icd_amt, crt_dt FROM case_lines WHERE activeyn = 'Y'),
cat AS (SELECT surgery_id, surgery_desc, surgery_amt FROM (
          SELECT *, row_number() OVER (PARTITION BY surgery_id ORDER BY cr_dt DESC, surgery_sk DESC) AS r
          FROM procedures) WHERE r = 1)
SELECT f.case_followup_id, f.case_id, CASE WHEN c.patient_scheme = 'CD501' THEN 'EHS' ELSE 'WJHS' END AS patient_scheme,
       c.case_no, pat.ration_card_no AS patient_card_no, pat.patient_name, c.case_patient_no AS patient_id,
       pat.patient_ipop_type, pat.age AS patient_age, pat.patient_gender, pat.reg_hosp_date AS patient_reg_hosp_date,
       pat.patient_mandal, pat.patient_district, pat.patient_state, c.case_hosp_code AS hospital_code,
       h.hosp_name AS hospital_name, CASE h.hosp_type WHEN 'C' THEN 'Corporate' WHEN 'G' THEN 'Government' END
         AS hospital_type, h.govt_hosp_type, hd.loc_name AS hospital_district, hs.loc_name AS hospital_state,
       c.case_status, c.lst_upd_dt AS case_current_status_date, f.claim_paid AS claim_paid_amount,
       l.dis_main_code AS speciality_code, l.surgery_code AS procedure_code, cat.surgery_desc AS procedure_name,
       l.crt_dt AS therapy_raised_date, c.cs_preauth_dt AS therapy_initiated_date,
       c.cs_apprv_rej_dt AS therapy_approved_date, cat.surgery_amt AS therapy_defined_amount, l.icd_amt AS line_amount,
       c.cs_surg_dt AS surgery_date, c.cs_dis_dt AS discharge_date, c.clm_sub_dt AS claim_submitted_date,
       f.crt_dt AS followup_taken_date, f.actual_package AS followup_package_amount,
       f.followup_status AS followup_status_code, {sql_fy('c.case_regn_date')} AS case_regn_fy,
       CASE WHEN c.case_regn_date IS NOT NULL THEN 'Q' || CAST(((month(c.case_regn_date) + 8) % 12) // 3 + 1 AS VARCHAR) END
         AS case_regn_quarter
FROM followups f JOIN cases c ON c.case_id = f.case_id
LEFT JOIN lines l ON l.case_id = c.case_id LEFT JOIN cat ON cat.surgery_id = l.surgery_code
LEFT JOIN pat ON pat.patient_id = c.case_patient_no
LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code
LEFT JOIN locations hd ON hd.loc_id = h.dist_id LEFT JOIN locations hs ON hs.loc_id = hd.loc_parnt_id
"""
