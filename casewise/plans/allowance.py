"""Post-operative rest allowance reports: eligibility, payment, bank account
submission, the benefit overview and overlapping rest periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import fiscal_year, on_or_after_day
from casewise.operators.latest import current_version
from casewise.operators.locations import district_and_state
from casewise.operators.measures import approved_amount, count_once
from casewise.operators.screening import neighbour_in_sequence
from casewise.operators.status import acted, flag_cases, keep_cases, reached_group
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy
from casewise.sources import warehouse

_APPROVED_SQL = ("SELECT DISTINCT a.case_id FROM case_audit a JOIN status_groups g "
                 "ON g.status_id = a.act_id AND g.group_id = 'CD17'")
_VERSION_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY surgery_id ORDER BY cr_dt DESC,
                  surgery_sk DESC) AS vr FROM procedures) WHERE vr = 1)"""

# Rest days granted for the standard allowance amounts; other amounts give
# one day per 225 rupees, rounded.
REST_DAYS_BY_AMOUNT = [(5000, 30), (10000, 60), (15000, 90), (30000, 180), (60000, 360)]
REST_DAY_RATE = 225


def rest_days(amount):
    """Rest days for an allowance amount."""
    a = F.col(amount) if isinstance(amount, str) else amount
    expr = None
    for amt, days in REST_DAYS_BY_AMOUNT:
        expr = F.when(a == amt, F.lit(days)) if expr is None else expr.when(a == amt, F.lit(days))
    return expr.otherwise(F.round(a / F.lit(REST_DAY_RATE), 0).cast("int"))


def _approved_since(t, date_col: str, since: str, cols) -> DataFrame:
    cases = t.cases.filter(on_or_after_day(date_col, since)).select(*cols)
    return keep_cases(cases, reached_group(t, R.APPROVED_GROUP))


def _versions(t) -> DataFrame:
    return current_version(t.procedures.select("surgery_id", "surgery_sk", "cr_dt", "is_perdm", "postops_amt"),
                           tiebreak="surgery_sk").select(F.col("surgery_id").alias("surgery_code"), "is_perdm",
                                                         "postops_amt")


def allowance_eligible_paid(spark: SparkSession, source, since: str = "2019-04-01") -> DataFrame:
    """Approved cases registered since a date, per line, flagged eligible for
    and paid a rest allowance, with the paid claim amount counted once."""
    t = warehouse(spark, source)
    cases = _approved_since(t, "case_regn_date", since, ["case_id", "cs_cl_amount"])
    rows = cases.join(t.case_lines.select("case_id", "surgery_code", "crt_dt"), "case_id").join(
        _versions(t), "surgery_code", "left")
    rows = flag_cases(rows, acted(t, [R.ALLOWANCE_PAID]), "paid")
    rows = count_once(rows, ["case_id"], [F.col("surgery_code"), F.col("crt_dt")], ["cs_cl_amount"])
    eligible = F.when((F.col("is_perdm") == "Y") & F.col("postops_amt").isNotNull(), 1).otherwise(0)
    return rows.select("case_id", "surgery_code", eligible.cast("int").alias("eligible"), "paid", "postops_amt",
                       F.col("cs_cl_amount").alias("case_paid_amt"))


ALLOWANCE_ELIGIBLE_PAID_SQL = f"""
WITH c AS (SELECT case_id, cs_cl_amount FROM cases
           WHERE case_regn_date >= TIMESTAMP '2019-04-01' AND case_id IN ({_APPROVED_SQL})),
r AS (SELECT c.case_id, l.surgery_code, v.is_perdm, v.postops_amt, c.cs_cl_amount,
             row_number() OVER (PARTITION BY c.case_id ORDER BY l.surgery_code, l.crt_dt) AS n
      FROM c JOIN case_lines l ON l.case_id = c.case_id LEFT JOIN {_VERSION_SQL} v ON v.surgery_id = l.surgery_code)
SELECT case_id, surgery_code,
       CAST(CASE WHEN is_perdm = 'Y' AND postops_amt IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS eligible,
       CAST(CASE WHEN case_id IN (SELECT case_id FROM case_audit WHERE act_id = 'CD1002') THEN 1 ELSE 0 END AS INTEGER)
         AS paid,
       postops_amt, CASE WHEN n = 1 THEN cs_cl_amount ELSE CAST(0 AS DECIMAL(18,2)) END AS case_paid_amt
FROM r
"""


def allowance_account_submitted(spark: SparkSession, source, since: str = "2019-12-01") -> DataFrame:
    """Allowance-eligible lines of approved cases registered since a date,
    flagged when the patient's bank account for that procedure was submitted."""
    t = warehouse(spark, source)
    cases = _approved_since(t, "case_regn_date", since, ["case_id"])
    eligible = current_version(t.procedures.select("surgery_id", "cr_dt", "is_perdm")).filter(
        F.col("is_perdm") == "Y").select(F.col("surgery_id").alias("surgery_code")).distinct()
    lines = t.case_lines.select("case_id", "surgery_code").join(eligible, "surgery_code", "left_semi")
    submitted = (t.case_audit.filter(F.col("act_id") == R.ACCOUNT_SUBMITTED)
                 .select("case_id", F.col("surgery_id").alias("surgery_code"), "crt_dt")
                 .groupBy("case_id", "surgery_code").agg(F.max("crt_dt").alias("submitted_dt"),
                                                         F.lit(1).alias("submitted")))
    rows = cases.join(lines, "case_id").join(submitted, ["case_id", "surgery_code"], "left")
    return rows.select("case_id", "surgery_code", F.coalesce("submitted", F.lit(0)).cast("int").alias("submitted"),
                       "submitted_dt")


ALLOWANCE_ACCOUNT_SUBMITTED_SQL = f"""
WITH v AS (SELECT DISTINCT surgery_id FROM (
             SELECT *, rank() OVER (PARTITION BY surgery_id ORDER BY cr_dt DESC) AS r FROM procedures)
           WHERE r = 1 AND is_perdm = 'Y'),
s AS (SELECT case_id, surgery_id, max(crt_dt) AS dt FROM case_audit WHERE act_id = 'CD4033' GROUP BY 1, 2)
SELECT c.case_id, l.surgery_code, CAST(CASE WHEN s.dt IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS submitted,
       s.dt AS submitted_dt
FROM cases c JOIN case_lines l ON l.case_id = c.case_id
LEFT JOIN s ON s.case_id = c.case_id AND s.surgery_id = l.surgery_code
WHERE c.case_regn_date >= TIMESTAMP '2019-12-01' AND c.case_id IN ({_APPROVED_SQL})
  AND l.surgery_code IN (SELECT surgery_id FROM v)
"""


def allowance_benefit_overview(spark: SparkSession, source, since: str = "2023-04-01") -> DataFrame:
    """Cases decided since a date, approved or not, per line, with the utilised amount
    and the rest allowance kept only on the line with the highest allowance
    (other lines carry 0), so both can be summed over lines."""
    t = warehouse(spark, source)
    cases = t.cases.filter(on_or_after_day("cs_apprv_rej_dt", since)).select(
        "case_id", "cs_apprv_rej_dt", "tot_pckg_amt", "case_ceo_aprv_amt", "case_trust_aprv_amt")
    rows = (cases.withColumn("utilised_amt", approved_amount())
            .join(t.case_lines.select("case_id", "surgery_code", "crt_dt"), "case_id", "left")
            .join(_versions(t), "surgery_code", "left")
            .withColumn("allowance_amt", F.col("postops_amt")))
    rows = count_once(rows, ["case_id"], [F.col("postops_amt").desc_nulls_last(), F.col("surgery_code"),
                                          F.col("crt_dt")], ["utilised_amt", "allowance_amt"])
    return rows.select("case_id", "surgery_code", "postops_amt", "utilised_amt", "allowance_amt",
                       fiscal_year("cs_apprv_rej_dt").alias("fiscal_year"))


ALLOWANCE_BENEFIT_OVERVIEW_SQL = f"""
WITH c AS (SELECT case_id, cs_apprv_rej_dt,
                  CASE WHEN tot_pckg_amt > 450000 THEN case_ceo_aprv_amt
                       WHEN tot_pckg_amt <= 450000 THEN case_trust_aprv_amt END AS utilised_amt
           FROM cases WHERE cs_apprv_rej_dt >= TIMESTAMP '2023-04-01'),
r AS (SELECT c.*, l.surgery_code, v.postops_amt,
             row_number() OVER (PARTITION BY c.case_id ORDER BY v.postops_amt DESC NULLS LAST, l.surgery_code,
                                l.crt_dt) AS n
      FROM c LEFT JOIN case_lines l ON l.case_id = c.case_id LEFT JOIN {_VERSION_SQL} v ON v.surgery_id = l.surgery_code)
SELECT case_id, surgery_code, postops_amt,
       CASE WHEN n = 1 THEN utilised_amt ELSE CAST(0 AS DECIMAL(18,2)) END AS utilised_amt,
       CASE WHEN n = 1 THEN postops_amt ELSE CAST(0 AS DECIMAL(18,2)) END AS allowance_amt,
       {sql_fy('cs_apprv_rej_dt')} AS fiscal_year
FROM r
"""


_CASE_FACTS = ["case_patient_no", "cs_dis_dt", "cs_apprv_rej_dt", "allowance_amt"]


def _named(rows: DataFrame, t, prefix: str) -> DataFrame:
    """Add names of the speciality, procedure and hospital, and the hospital's place, of the case with this prefix."""
    specialities = t.code_names.select(F.col("cmb_dtl_id").alias(f"{prefix}cs_dis_main_code"),
                                       F.col("cmb_dtl_name").alias(f"{prefix}speciality_name"))
    procedures = current_version(t.procedures.select("surgery_id", "surgery_sk", "cr_dt", "surgery_desc"), tiebreak="surgery_sk")
    procedures = procedures.select(F.col("surgery_id").alias(f"{prefix}surgery_code"),
                                   F.col("surgery_desc").alias(f"{prefix}procedure_name"))
    places = district_and_state(t.locations, "dist_id", f"{prefix}hospital_district", f"{prefix}hospital_state")
    hospitals = t.hospitals.join(places, "dist_id", "left").select(
        F.col("hosp_id").alias(f"{prefix}case_hosp_code"), F.col("hosp_name").alias(f"{prefix}hosp_name"),
        F.col("hosp_type").alias(f"{prefix}hosp_type"), f"{prefix}hospital_district", f"{prefix}hospital_state")
    return (rows.join(specialities, f"{prefix}cs_dis_main_code", "left").join(procedures, f"{prefix}surgery_code", "left")
            .join(hospitals, f"{prefix}case_hosp_code", "left"))


_NAMES = ["speciality_name", "procedure_name", "hosp_name", "hosp_type", "hospital_district", "hospital_state"]


def allowance_paid_overlap(spark: SparkSession, source, since: str = "2022-04-01") -> DataFrame:
    """Paid rest allowances whose rest period reaches the same card's next
    allowance payment, paired with that next case.

    Approved cases registered since ``since`` with an allowance payment
    (latest CD1002 time) keep their highest-allowance line; the rest period
    runs from discharge for the days the allowance buys. Each case is paired
    with the card's next such case by discharge time (then case id), and a
    row is reported when the rest period ends on or after that case's payment.
    Speciality, procedure, hospital, patient and dates are given for both cases.
    """
    t = warehouse(spark, source)
    cases = _approved_since(t, "case_regn_date", since, [
        "case_id", "case_patient_no", "cs_dis_dt", "cs_apprv_rej_dt", "cs_dis_main_code", "case_hosp_code"]).filter(
        F.col("cs_dis_dt").isNotNull())
    paid = (t.case_audit.filter(F.col("act_id") == R.ALLOWANCE_PAID).groupBy("case_id")
            .agg(F.max("crt_dt").alias("paid_dt")))
    top = (t.case_lines.select("case_id", "surgery_code").join(_versions(t), "surgery_code")
           .groupBy("case_id").agg(F.max(F.struct("postops_amt", "surgery_code")).alias("_top"))
           .select("case_id", F.col("_top.postops_amt").alias("allowance_amt"), "_top.surgery_code"))
    cards = t.patients.filter(F.col("ration_card_no").isNotNull()).select(
        F.col("patient_id").alias("case_patient_no"), "ration_card_no")
    rows = (cases.join(paid, "case_id").join(top, "case_id").join(cards, "case_patient_no")
            .filter(F.col("allowance_amt").isNotNull() & (F.col("allowance_amt") != 0))
            .withColumn("rest_days", rest_days("allowance_amt"))
            .withColumn("rest_end_dt", F.timestamp_add("DAY", F.col("rest_days"), F.col("cs_dis_dt"))))
    seq = neighbour_in_sequence(rows, "ration_card_no", ["cs_dis_dt", "case_id"], [
        "case_id", "paid_dt", "cs_dis_main_code", "surgery_code", "case_hosp_code", *_CASE_FACTS],
        F.to_date("cs_dis_dt"), direction="next", prefix="next_")
    pairs = seq.filter(F.col("next_case_id").isNotNull() & (F.col("rest_end_dt") >= F.col("next_paid_dt")))
    return _named(_named(pairs, t, ""), t, "next_").select(
        "case_id", "ration_card_no", "cs_dis_dt", "allowance_amt", "rest_days", "rest_end_dt", "paid_dt",
        "next_case_id", "next_paid_dt", "case_patient_no", "cs_apprv_rej_dt", *_NAMES,
        *(f"next_{c}" for c in [*_CASE_FACTS, *_NAMES]))


_NAMES_SQL = """{0}n.cmb_dtl_name AS {1}speciality_name, {0}v.surgery_desc AS {1}procedure_name, {0}h.hosp_name AS {1}hosp_name,
       {0}h.hosp_type AS {1}hosp_type, {0}d.loc_name AS {1}hospital_district, {0}s.loc_name AS {1}hospital_state"""
_NAME_JOINS_SQL = f"""
LEFT JOIN code_names {{0}}n ON {{0}}n.cmb_dtl_id = {{1}}.cs_dis_main_code
LEFT JOIN {_VERSION_SQL} {{0}}v ON {{0}}v.surgery_id = {{1}}.surgery_code
LEFT JOIN hospitals {{0}}h ON {{0}}h.hosp_id = {{1}}.case_hosp_code
LEFT JOIN locations {{0}}d ON {{0}}d.loc_id = {{0}}h.dist_id LEFT JOIN locations {{0}}s ON {{0}}s.loc_id = {{0}}d.loc_parnt_id"""
ALLOWANCE_PAID_OVERLAP_SQL = f"""
WITH c AS (SELECT case_id, case_patient_no, cs_dis_dt, cs_apprv_rej_dt, cs_dis_main_code, case_hosp_code FROM cases
           WHERE case_regn_date >= TIMESTAMP '2022-04-01' AND case_id IN ({_APPROVED_SQL}) AND cs_dis_dt IS NOT NULL),
p AS (SELECT case_id, max(crt_dt) AS paid_dt FROM case_audit WHERE act_id = 'CD1002' GROUP BY 1),
t AS (SELECT l.case_id, l.surgery_code, v.postops_amt AS allowance_amt FROM case_lines l
      JOIN {_VERSION_SQL} v ON v.surgery_id = l.surgery_code
      QUALIFY row_number() OVER (PARTITION BY l.case_id ORDER BY v.postops_amt DESC NULLS LAST, l.surgery_code DESC) = 1),
r AS (SELECT c.*, pt.ration_card_no, t.allowance_amt, t.surgery_code, p.paid_dt,
             CAST(CASE WHEN t.allowance_amt = 5000 THEN 30 WHEN t.allowance_amt = 10000 THEN 60
                  WHEN t.allowance_amt = 15000 THEN 90 WHEN t.allowance_amt = 30000 THEN 180
                  WHEN t.allowance_amt = 60000 THEN 360 ELSE round(t.allowance_amt / 225, 0) END AS INTEGER) AS rest_days
      FROM c JOIN p ON p.case_id = c.case_id JOIN t ON t.case_id = c.case_id
      JOIN patients pt ON pt.patient_id = c.case_patient_no
      WHERE pt.ration_card_no IS NOT NULL AND t.allowance_amt IS NOT NULL AND t.allowance_amt <> 0),
q AS (SELECT *, cs_dis_dt + rest_days * INTERVAL 1 DAY AS rest_end_dt, lead(case_id) OVER w AS next_case_id
      FROM r WINDOW w AS (PARTITION BY ration_card_no ORDER BY cs_dis_dt, case_id))
SELECT q.case_id, q.ration_card_no, q.cs_dis_dt, q.allowance_amt, q.rest_days, q.rest_end_dt, q.paid_dt, q.next_case_id,
       x.paid_dt AS next_paid_dt, q.case_patient_no, q.cs_apprv_rej_dt, {_NAMES_SQL.format('own_', '')},
       x.case_patient_no AS next_case_patient_no, x.cs_dis_dt AS next_cs_dis_dt, x.cs_apprv_rej_dt AS next_cs_apprv_rej_dt,
       x.allowance_amt AS next_allowance_amt, {_NAMES_SQL.format('other_', 'next_')}
FROM q JOIN r x ON x.case_id = q.next_case_id {_NAME_JOINS_SQL.format('own_', 'q')} {_NAME_JOINS_SQL.format('other_', 'x')}
WHERE q.rest_end_dt >= x.paid_dt
"""
