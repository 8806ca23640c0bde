"""External card lists of another programme: union, utilisation and the
cases of listed households, plus approximate reports over patients and
claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import fiscal_year, key_parent, on_or_after_day
from casewise.operators.backlog import waiting_hours
from casewise.functions.rules import code_owner
from casewise.operators.measures import allocate_evenly
from casewise.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from casewise.plans import rules as R
from casewise.sources import warehouse

_REG_KEYS = ["householdcardno", "uhid_value", "district_name"]
_FAMILY_SQL = "CASE WHEN strpos({c}, '/') > 0 THEN split_part({c}, '/', 1) ELSE {c} END"


def registry_card_union(spark: SparkSession, source) -> DataFrame:
    """The three card lists stacked into one distinct list, with the number of
    lists each entry appears in."""
    t = warehouse(spark, source)
    return t.card_registry.groupBy(*_REG_KEYS).agg(F.countDistinct("list_name").alias("lists"))


REGISTRY_CARD_UNION_SQL = """
SELECT householdcardno, uhid_value, district_name, count(DISTINCT list_name) AS lists
FROM card_registry GROUP BY ALL
"""


def _used_families(t, since: str) -> DataFrame:
    cases = t.cases.filter(on_or_after_day("cs_preauth_dt", since)).select("case_patient_no")
    pats = t.patients.filter(F.col("ration_card_no").isNotNull()).select(
        F.col("patient_id").alias("case_patient_no"), key_parent("ration_card_no").alias("family_card"))
    return pats.join(cases, "case_patient_no", "left_semi").select("family_card").distinct()


def registry_cards_utilisation(spark: SparkSession, source, since: str = "2019-04-01") -> DataFrame:
    """Distinct listed cards, flagged 'Y' when the household raised a preauth since a date."""
    t = warehouse(spark, source)
    cards = t.card_registry.select(*_REG_KEYS).distinct().withColumn("family_card", key_parent("householdcardno"))
    used = _used_families(t, since).withColumn("_used", F.lit(1))
    return cards.join(used, "family_card", "left").select(
        *_REG_KEYS, "family_card", F.when(F.col("_used") == 1, "Y").otherwise("N").alias("utilised"))


REGISTRY_CARDS_UTILISATION_SQL = f"""
WITH u AS (SELECT DISTINCT {_FAMILY_SQL.format(c='p.ration_card_no')} AS fam
           FROM patients p JOIN cases c ON c.case_patient_no = p.patient_id
           WHERE c.cs_preauth_dt >= TIMESTAMP '2019-04-01' AND p.ration_card_no IS NOT NULL),
r AS (SELECT DISTINCT householdcardno, uhid_value, district_name FROM card_registry)
SELECT r.*, {_FAMILY_SQL.format(c='r.householdcardno')} AS family_card,
       CASE WHEN {_FAMILY_SQL.format(c='r.householdcardno')} IN (SELECT fam FROM u) THEN 'Y' ELSE 'N' END AS utilised
FROM r
"""


def registry_case_lines(spark: SparkSession, source, since: str = "2019-04-01") -> DataFrame:
    """Cases of listed households registered since a date, per line, with the
    approved preauth amount split evenly over the lines."""
    t = warehouse(spark, source)
    listed = t.card_registry.select(key_parent("householdcardno").alias("family_card")).distinct()
    pats = t.patients.filter(F.col("ration_card_no").isNotNull()).select(
        F.col("patient_id").alias("case_patient_no"), key_parent("ration_card_no").alias("family_card")).join(
        listed, "family_card", "left_semi")
    cases = t.cases.filter(on_or_after_day("case_regn_date", since)).select(
        "case_id", "case_patient_no", "pck_appv_amt", "cs_cl_amount", "cs_clm_bill_amt").join(pats, "case_patient_no")
    rows = allocate_evenly(cases, t.case_lines.select("case_id", "surgery_code"), "case_id", "pck_appv_amt",
                           "line_preauth_amt")
    return rows.select("case_id", "family_card", "surgery_code", "line_preauth_amt",
                       F.coalesce("cs_cl_amount", "cs_clm_bill_amt").alias("claim_amt"))


REGISTRY_CASE_LINES_SQL = f"""
WITH fam AS (SELECT DISTINCT {_FAMILY_SQL.format(c='householdcardno')} AS f FROM card_registry),
c AS (SELECT c.*, {_FAMILY_SQL.format(c='p.ration_card_no')} AS family_card
      FROM cases c JOIN patients p ON p.patient_id = c.case_patient_no
      WHERE c.case_regn_date >= TIMESTAMP '2019-04-01' AND p.ration_card_no IS NOT NULL
        AND {_FAMILY_SQL.format(c='p.ration_card_no')} IN (SELECT f FROM fam)),
n AS (SELECT case_id, count(*) AS k FROM case_lines GROUP BY 1)
SELECT c.case_id, c.family_card, l.surgery_code,
       CASE WHEN n.k IS NULL THEN c.pck_appv_amt
            ELSE CAST(CAST((CAST(c.pck_appv_amt * 100 AS HUGEINT) * 2 + n.k) // (2 * n.k) AS DECIMAL(38,0)) / 100
                      AS DECIMAL(18,2)) END AS line_preauth_amt,
       coalesce(c.cs_cl_amount, c.cs_clm_bill_amt) AS claim_amt
FROM c LEFT JOIN case_lines l ON l.case_id = c.case_id LEFT JOIN n ON n.case_id = c.case_id
"""


def approx_distinct_patients_by_district(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct treated patients per patient district and fiscal
    year of registration (exact for small groups), with exact case counts."""
    t = warehouse(spark, source)
    pats = t.patients.select(F.col("patient_id").alias("case_patient_no"), "district_code")
    rows = t.cases.select("case_patient_no", fiscal_year("case_regn_date").alias("fiscal_year")).join(
        pats, "case_patient_no", "left")
    out = approx_distinct(rows, ["district_code", "fiscal_year"], "case_patient_no", "patients_est",
                          extra_aggs=[F.count(F.lit(1)).alias("cases")])
    return out.select("district_code", "fiscal_year", "patients_est", "cases")


def approx_claim_wait_quantiles(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of whole hours waiting per claim queue."""
    t = warehouse(spark, source)
    aged = (t.cases.select("case_status", "lst_upd_dt")
            .withColumn("claim_pending_by", code_owner("case_status", R.CLAIM_OWNERS))
            .filter(F.col("claim_pending_by").isNotNull())
            .withColumn("h", waiting_hours("lst_upd_dt", as_of)))
    out = approx_quantiles(aged, ["claim_pending_by"], "h", [0.5, 0.9], ["p50_hours", "p90_hours"])
    return out.select("claim_pending_by", "n", F.col("p50_hours").cast("bigint").alias("p50_hours"),
                      F.col("p90_hours").cast("bigint").alias("p90_hours"))


def heavy_hitter_reviewers(spark: SparkSession, source, share: float = 0.02) -> DataFrame:
    """Users who performed at least ``share`` of all logged actions."""
    t = warehouse(spark, source)
    return heavy_hitters(t.case_audit.select("act_by"), "act_by", share, "actions_est")
