"""Repeat-use screening of ration cards and households.

Flags cards that used the same procedure or speciality more than once, cards
spread over several procedures or specialities, households with several
treated members in a year, the gaps between consecutive chemotherapy cases of
a card, and readmissions per fiscal year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import fiscal_year, key_parent, on_or_after_day
from casewise.operators.measures import turnaround
from casewise.operators.screening import (first_per_entity, multi_distinct_usage, neighbour_in_sequence,
                                          repeat_usage)
from casewise.operators.status import acted, keep_cases, reached_group
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy, sql_list
from casewise.sources import warehouse

_APPROVED_SQL = ("SELECT DISTINCT a.case_id FROM case_audit a JOIN status_groups g "
                 "ON g.status_id = a.act_id AND g.group_id = 'CD17'")
_FAMILY_SQL = "CASE WHEN strpos({c}, '/') > 0 THEN split_part({c}, '/', 1) ELSE {c} END"


def _approved_cases_since(t, since: str, cols) -> DataFrame:
    cases = t.cases.filter(on_or_after_day("cs_apprv_rej_dt", since)).select(*cols)
    return keep_cases(cases, reached_group(t, R.APPROVED_GROUP))


def _cards(t) -> DataFrame:
    return t.patients.filter(F.col("ration_card_no").isNotNull()).select(
        F.col("patient_id").alias("case_patient_no"), "ration_card_no")


def _real_cards(t) -> DataFrame:
    return _cards(t).withColumn("family_card", key_parent("ration_card_no")).filter(
        ~F.col("family_card").isin(R.PLACEHOLDER_CARDS))


def card_procedure_repeats(spark: SparkSession, source, since: str = "2022-04-01") -> DataFrame:
    """Approved cases (per line) whose card used the same procedure more than once."""
    t = warehouse(spark, source)
    cases = _approved_cases_since(t, since, ["case_id", "case_patient_no", "cs_apprv_rej_dt"])
    rows = cases.join(_real_cards(t), "case_patient_no").join(
        t.case_lines.select("case_id", "surgery_code"), "case_id", "left")
    return repeat_usage(rows, ["ration_card_no", "surgery_code"]).select(
        "case_id", "ration_card_no", "family_card", "surgery_code", "cs_apprv_rej_dt", "times_used")


CARD_PROCEDURE_REPEATS_SQL = f"""
WITH b AS (
  SELECT c.case_id, p.ration_card_no, {_FAMILY_SQL.format(c='p.ration_card_no')} AS family_card, l.surgery_code,
         c.cs_apprv_rej_dt
  FROM cases c JOIN patients p ON p.patient_id = c.case_patient_no
  LEFT JOIN case_lines l ON l.case_id = c.case_id
  WHERE c.cs_apprv_rej_dt >= TIMESTAMP '2022-04-01' AND c.case_id IN ({_APPROVED_SQL})
    AND p.ration_card_no IS NOT NULL
    AND {_FAMILY_SQL.format(c='p.ration_card_no')} NOT IN ({sql_list(R.PLACEHOLDER_CARDS)})),
n AS (SELECT *, count(*) OVER (PARTITION BY ration_card_no, surgery_code) AS times_used FROM b)
SELECT * FROM n WHERE times_used > 1
"""


def card_speciality_repeats(spark: SparkSession, source, since: str = "2022-04-01") -> DataFrame:
    """Approved cases whose card was treated in the same speciality more than once."""
    t = warehouse(spark, source)
    cases = _approved_cases_since(t, since, ["case_id", "case_patient_no", "cs_dis_main_code"])
    rows = cases.join(_real_cards(t), "case_patient_no")
    return repeat_usage(rows, ["ration_card_no", "cs_dis_main_code"]).select(
        "case_id", "ration_card_no", "cs_dis_main_code", "times_used")


CARD_SPECIALITY_REPEATS_SQL = f"""
WITH b AS (
  SELECT c.case_id, p.ration_card_no, c.cs_dis_main_code
  FROM cases c JOIN patients p ON p.patient_id = c.case_patient_no
  WHERE c.cs_apprv_rej_dt >= TIMESTAMP '2022-04-01' AND c.case_id IN ({_APPROVED_SQL})
    AND p.ration_card_no IS NOT NULL
    AND {_FAMILY_SQL.format(c='p.ration_card_no')} NOT IN ({sql_list(R.PLACEHOLDER_CARDS)})),
n AS (SELECT *, count(*) OVER (PARTITION BY ration_card_no, cs_dis_main_code) AS times_used FROM b)
SELECT * FROM n WHERE times_used > 1
"""


def card_multi_procedure_use(spark: SparkSession, source, since: str = "2022-04-01") -> DataFrame:
    """Every catalogued procedure line of approved cases of cards that used two
    or more distinct procedures."""
    t = warehouse(spark, source)
    cases = _approved_cases_since(t, since, ["case_id", "case_patient_no", "cs_apprv_rej_dt"])
    catalogue = t.procedures.select(F.col("surgery_id").alias("surgery_code")).distinct()
    lines = t.case_lines.select("case_id", "surgery_code").join(catalogue, "surgery_code", "left_semi")
    rows = cases.join(_cards(t), "case_patient_no").join(lines, "case_id")
    return multi_distinct_usage(rows, "ration_card_no", "surgery_code", "n_procedures").select(
        "case_id", "ration_card_no", "surgery_code", "n_procedures",
        fiscal_year("cs_apprv_rej_dt").alias("fiscal_year"))


CARD_MULTI_PROCEDURE_USE_SQL = f"""
WITH b AS (
  SELECT c.case_id, p.ration_card_no, l.surgery_code, c.cs_apprv_rej_dt
  FROM cases c JOIN patients p ON p.patient_id = c.case_patient_no
  JOIN case_lines l ON l.case_id = c.case_id
  WHERE c.cs_apprv_rej_dt >= TIMESTAMP '2022-04-01' AND c.case_id IN ({_APPROVED_SQL})
    AND p.ration_card_no IS NOT NULL AND l.surgery_code IN (SELECT surgery_id FROM procedures)),
n AS (SELECT ration_card_no, count(DISTINCT surgery_code) AS n FROM b GROUP BY 1 HAVING count(DISTINCT surgery_code) >= 2)
SELECT b.case_id, b.ration_card_no, b.surgery_code, n.n AS n_procedures, {sql_fy('b.cs_apprv_rej_dt')} AS fiscal_year
FROM b JOIN n ON n.ration_card_no = b.ration_card_no
"""


def card_multi_speciality_use(spark: SparkSession, source, since: str = "2022-04-01") -> DataFrame:
    """Every line of approved cases of cards treated in two or more distinct specialities."""
    t = warehouse(spark, source)
    cases = _approved_cases_since(t, since, ["case_id", "case_patient_no", "cs_dis_main_code", "cs_apprv_rej_dt"])
    carded = cases.join(_cards(t), "case_patient_no")
    rows = multi_distinct_usage(carded, "ration_card_no", "cs_dis_main_code", "n_specialities").join(t.case_lines.select("case_id", "surgery_code"), "case_id",
                                                      "left")
    return rows.select("case_id", "ration_card_no", "cs_dis_main_code", "surgery_code", "n_specialities",
                       fiscal_year("cs_apprv_rej_dt").alias("fiscal_year"))


CARD_MULTI_SPECIALITY_USE_SQL = f"""
WITH b AS (
  SELECT c.case_id, p.ration_card_no, c.cs_dis_main_code, c.cs_apprv_rej_dt
  FROM cases c JOIN patients p ON p.patient_id = c.case_patient_no
  WHERE c.cs_apprv_rej_dt >= TIMESTAMP '2022-04-01' AND c.case_id IN ({_APPROVED_SQL})
    AND p.ration_card_no IS NOT NULL),
n AS (SELECT ration_card_no, count(DISTINCT cs_dis_main_code) AS n FROM b GROUP BY 1
      HAVING count(DISTINCT cs_dis_main_code) >= 2)
SELECT b.case_id, b.ration_card_no, b.cs_dis_main_code, l.surgery_code, n.n AS n_specialities,
       {sql_fy('b.cs_apprv_rej_dt')} AS fiscal_year
FROM b JOIN n ON n.ration_card_no = b.ration_card_no LEFT JOIN case_lines l ON l.case_id = b.case_id
"""


def chemo_gap_days(spark: SparkSession, source, since: str = "2022-04-01",
                   speciality: str = R.CHEMO_SPECIALITY) -> DataFrame:
    """Days between consecutive allowance-paid chemotherapy approvals of the
    same card, with a gap band; a card's first case has no row."""
    t = warehouse(spark, source)
    cases = _approved_cases_since(t, since, ["case_id", "case_patient_no", "cs_dis_main_code", "cs_apprv_rej_dt"])
    cases = keep_cases(cases.filter(F.col("cs_dis_main_code") == speciality),
                       acted(t, [R.ALLOWANCE_PAID]))
    rows = cases.join(_cards(t), "case_patient_no")
    seq = neighbour_in_sequence(rows, "ration_card_no", ["cs_apprv_rej_dt", "case_id"],
                                ["cs_apprv_rej_dt", "case_id"], F.to_date("cs_apprv_rej_dt"))
    seq = seq.filter(F.col("prev_case_id").isNotNull())
    seq = turnaround(seq, "prev_cs_apprv_rej_dt", "cs_apprv_rej_dt", "_h", None)
    gap = F.round(F.col("_h").cast("double") / 24.0).cast("bigint")
    band = F.when(gap <= 5, "0-5")
    for lo in range(6, 30, 5):
        band = band.when(gap <= lo + 4, f"{lo}-{lo + 4}")
    band = band.otherwise("Above 30")
    return seq.select("case_id", "ration_card_no", "prev_case_id", gap.alias("gap_days"), band.alias("gap_band"))


CHEMO_GAP_DAYS_SQL = f"""
WITH b AS (
  SELECT c.case_id, p.ration_card_no, c.cs_apprv_rej_dt
  FROM cases c JOIN patients p ON p.patient_id = c.case_patient_no
  WHERE c.cs_apprv_rej_dt >= TIMESTAMP '2022-04-01' AND c.cs_dis_main_code = 'S11'
    AND c.case_id IN ({_APPROVED_SQL}) AND c.case_id IN (SELECT case_id FROM case_audit WHERE act_id = 'CD1002')
    AND p.ration_card_no IS NOT NULL),
s AS (SELECT *, lag(case_id) OVER w AS prev_case_id, lag(cs_apprv_rej_dt) OVER w AS prev_dt FROM b
      WINDOW w AS (PARTITION BY ration_card_no ORDER BY cs_apprv_rej_dt, case_id)),
g AS (SELECT *, CAST(round(date_diff('hour', prev_dt, cs_apprv_rej_dt) / 24.0) AS BIGINT) AS gap_days
      FROM s WHERE prev_case_id IS NOT NULL)
SELECT case_id, ration_card_no, prev_case_id, gap_days,
  CASE WHEN gap_days <= 5 THEN '0-5' WHEN gap_days <= 10 THEN '6-10' WHEN gap_days <= 15 THEN '11-15'
       WHEN gap_days <= 20 THEN '16-20' WHEN gap_days <= 25 THEN '21-25' WHEN gap_days <= 30 THEN '26-30'
       ELSE 'Above 30' END AS gap_band
FROM g
"""


def unique_patients_by_year(spark: SparkSession, source) -> DataFrame:
    """Per fiscal year of registration: cases, distinct patients, and patients
    with a case that is not their first over all years.

    A case is "numbered 2 or more" exactly when it is not the patient's first
    case, so the first case comes from a grouped minimum instead of numbering
    every patient's cases in one window.
    """
    t = warehouse(spark, source)
    cases = t.cases.select("case_id", "case_patient_no", "case_regn_date")
    first = first_per_entity(cases, "case_patient_no", ["case_regn_date", "case_id"]).select(
        "case_patient_no", F.col("_first.case_id").alias("_first_case"))
    rows = cases.join(first, "case_patient_no", "left").withColumn("fiscal_year", fiscal_year("case_regn_date"))
    repeat = F.when(F.col("case_id") != F.col("_first_case"), F.col("case_patient_no"))
    return rows.filter(F.col("fiscal_year").isNotNull()).groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("cases"), F.countDistinct("case_patient_no").alias("unique_patients"),
        F.countDistinct(repeat).alias("readmitted_patients"))


UNIQUE_PATIENTS_BY_YEAR_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY case_patient_no ORDER BY case_regn_date, case_id) AS k,
                  {sql_fy('case_regn_date')} AS fiscal_year FROM cases)
SELECT fiscal_year, count(*) AS cases, count(DISTINCT case_patient_no) AS unique_patients,
       count(DISTINCT CASE WHEN k >= 2 THEN case_patient_no END) AS readmitted_patients
FROM n WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year
"""


def household_multi_member_cases(spark: SparkSession, source, since: str = "2022-04-01") -> DataFrame:
    """Operated cases since a date (per line) of households whose approved
    cases in some fiscal year cover two or more distinct members.

    The household is the family part of the ration card (placeholders and
    NULL cards never form one); qualifying households and years come from a
    distinct count per (household, fiscal year); the listed case itself need
    not be approved.
    """
    t = warehouse(spark, source)
    cards = _real_cards(t)
    approved = _approved_cases_since(t, since, ["case_id", "case_patient_no", "cs_apprv_rej_dt"]).join(
        cards, "case_patient_no")
    households = (approved.groupBy("family_card", fiscal_year("cs_apprv_rej_dt").alias("fiscal_year"))
                  .agg(F.countDistinct("case_patient_no").alias("members"))
                  .filter(F.col("members") >= 2)
                  .groupBy("family_card").agg(F.max("members").alias("max_members_in_year")))
    operated = (t.cases.filter(on_or_after_day("cs_apprv_rej_dt", since) & F.col("cs_surg_dt").isNotNull())
                .select("case_id", "case_patient_no", "cs_apprv_rej_dt", "cs_surg_dt"))
    rows = operated.join(cards, "case_patient_no").join(households, "family_card").join(
        t.case_lines.select("case_id", "surgery_code"), "case_id", "left")
    return rows.select("case_id", "case_patient_no", "ration_card_no", "family_card", "surgery_code",
                       "cs_apprv_rej_dt", "cs_surg_dt", "max_members_in_year",
                       fiscal_year("cs_apprv_rej_dt").alias("fiscal_year"))


HOUSEHOLD_MULTI_MEMBER_CASES_SQL = f"""
WITH cards AS (SELECT patient_id, ration_card_no, {_FAMILY_SQL.format(c='ration_card_no')} AS family_card
               FROM patients WHERE ration_card_no IS NOT NULL
                 AND {_FAMILY_SQL.format(c='ration_card_no')} NOT IN ({sql_list(R.PLACEHOLDER_CARDS)})),
a AS (SELECT k.family_card, {sql_fy('c.cs_apprv_rej_dt')} AS fy, count(DISTINCT c.case_patient_no) AS members
      FROM cases c JOIN cards k ON k.patient_id = c.case_patient_no
      WHERE c.cs_apprv_rej_dt >= TIMESTAMP '2022-04-01' AND c.case_id IN ({_APPROVED_SQL})
      GROUP BY 1, 2 HAVING count(DISTINCT c.case_patient_no) >= 2),
h AS (SELECT family_card, max(members) AS max_members_in_year FROM a GROUP BY 1)
SELECT c.case_id, c.case_patient_no, k.ration_card_no, k.family_card, l.surgery_code, c.cs_apprv_rej_dt,
       c.cs_surg_dt, h.max_members_in_year, {sql_fy('c.cs_apprv_rej_dt')} AS fiscal_year
FROM cases c JOIN cards k ON k.patient_id = c.case_patient_no JOIN h ON h.family_card = k.family_card
LEFT JOIN case_lines l ON l.case_id = c.case_id
WHERE c.cs_apprv_rej_dt >= TIMESTAMP '2022-04-01' AND c.cs_surg_dt IS NOT NULL
"""
