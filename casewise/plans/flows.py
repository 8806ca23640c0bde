"""Monthly flows and rankings per speciality, procedure and district.

Flows count and sum (case, line) pairs on two different dates and align the
two sides on month; rankings aggregate approved cases per fiscal year,
district and procedure and number them by amount or count. Case amounts
repeat on every line of a case, so flow sums are not additive across
procedures; the rankings sum each case once per group instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import fiscal_year
from casewise.operators.measures import approved_amount, period_flows, rank_within
from casewise.operators.status import keep_cases, reached_group
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy
from casewise.sources import warehouse

_APPROVED_SQL = ("SELECT DISTINCT a.case_id FROM case_audit a JOIN status_groups g "
                 "ON g.status_id = a.act_id AND g.group_id = 'CD17'")
SUM_TYPE = "decimal(28,2)"


def _pairs(t, cols) -> DataFrame:
    return t.cases.select("case_id", *cols).join(
        t.case_lines.select("case_id", "dis_main_code", "surgery_code"), "case_id")


def spec_procedure_claim_flows(spark: SparkSession, source) -> DataFrame:
    """Claims submitted (by submission month) against claims paid (by payment
    month) per line speciality and procedure, zero-filled."""
    t = warehouse(spark, source)
    pairs = _pairs(t, ["clm_sub_dt", "cs_clm_bill_amt", "payment_sent_date", "cs_cl_amount"])
    return period_flows(pairs, ["dis_main_code", "surgery_code"], [
        ("clm_sub_dt", "claims_submitted", "cs_clm_bill_amt", "submitted_amt", SUM_TYPE),
        ("payment_sent_date", "claims_paid", "cs_cl_amount", "paid_amt", SUM_TYPE)])


def _flows_sql(d1, n1, a1, s1, d2, n2, a2, s2) -> str:
    return f"""
WITH p AS (SELECT l.dis_main_code, l.surgery_code, c.* FROM cases c JOIN case_lines l ON l.case_id = c.case_id),
x AS (SELECT dis_main_code, surgery_code, CAST(date_trunc('month', {d1}) AS DATE) AS month, count(*) AS n,
             coalesce(sum({a1}), 0) AS s FROM p WHERE {d1} IS NOT NULL GROUP BY 1, 2, 3),
y AS (SELECT dis_main_code, surgery_code, CAST(date_trunc('month', {d2}) AS DATE) AS month, count(*) AS n,
             coalesce(sum({a2}), 0) AS s FROM p WHERE {d2} IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT dis_main_code, surgery_code, month FROM x UNION SELECT dis_main_code, surgery_code, month FROM y)
SELECT k.dis_main_code, k.surgery_code, k.month, CAST(coalesce(x.n, 0) AS BIGINT) AS {n1},
       CAST(coalesce(x.s, 0) AS DECIMAL(28,2)) AS {s1}, CAST(coalesce(y.n, 0) AS BIGINT) AS {n2},
       CAST(coalesce(y.s, 0) AS DECIMAL(28,2)) AS {s2}
FROM k LEFT JOIN x ON x.dis_main_code IS NOT DISTINCT FROM k.dis_main_code
                  AND x.surgery_code IS NOT DISTINCT FROM k.surgery_code AND x.month = k.month
       LEFT JOIN y ON y.dis_main_code IS NOT DISTINCT FROM k.dis_main_code
                  AND y.surgery_code IS NOT DISTINCT FROM k.surgery_code AND y.month = k.month
"""


SPEC_PROCEDURE_CLAIM_FLOWS_SQL = _flows_sql("clm_sub_dt", "claims_submitted", "cs_clm_bill_amt", "submitted_amt",
                                            "payment_sent_date", "claims_paid", "cs_cl_amount", "paid_amt")


def spec_procedure_preauth_flows(spark: SparkSession, source) -> DataFrame:
    """Preauths raised (by raise month) against preauths decided (by decision
    month) per line speciality and procedure, zero-filled."""
    t = warehouse(spark, source)
    pairs = _pairs(t, ["cs_preauth_dt", "tot_pckg_amt", "cs_apprv_rej_dt", "pck_appv_amt"])
    return period_flows(pairs, ["dis_main_code", "surgery_code"], [
        ("cs_preauth_dt", "preauths_raised", "tot_pckg_amt", "raised_amt", SUM_TYPE),
        ("cs_apprv_rej_dt", "preauths_decided", "pck_appv_amt", "decided_amt", SUM_TYPE)])


SPEC_PROCEDURE_PREAUTH_FLOWS_SQL = _flows_sql("cs_preauth_dt", "preauths_raised", "tot_pckg_amt", "raised_amt",
                                              "cs_apprv_rej_dt", "preauths_decided", "pck_appv_amt", "decided_amt")


def _district_procedure_groups(t) -> DataFrame:
    """(fiscal_year, state_name, district_code, surgery_code) with distinct
    approved-case counts and the utilised amount summed once per case."""
    cases = t.cases.filter(F.col("cs_apprv_rej_dt").isNotNull()).select(
        "case_id", "case_patient_no", "cs_apprv_rej_dt", "tot_pckg_amt", "case_ceo_aprv_amt", "case_trust_aprv_amt")
    cases = keep_cases(cases, reached_group(t, R.APPROVED_GROUP))
    pat = t.patients.select(F.col("patient_id").alias("case_patient_no"), "district_code")
    districts = t.locations.select(F.col("loc_id").alias("district_code"), F.col("loc_parnt_id").alias("_state_id"))
    states = t.locations.select(F.col("loc_id").alias("_state_id"), F.col("loc_name").alias("state_name"))
    per_case = (cases.join(pat, "case_patient_no", "left")
                .join(districts, "district_code", "left").join(states, "_state_id", "left")
                .select("case_id", "district_code", "state_name", fiscal_year("cs_apprv_rej_dt").alias("fiscal_year"),
                        approved_amount().alias("utilised")))
    lines = t.case_lines.select("case_id", "surgery_code").distinct()
    rows = per_case.join(lines, "case_id")
    return rows.groupBy("fiscal_year", "state_name", "district_code", "surgery_code").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("utilised").cast(SUM_TYPE).alias("total_amt"))


def district_procedure_amount_rank(spark: SparkSession, source) -> DataFrame:
    """Approved-case counts and utilised amounts per procedure, ranked by amount
    within each fiscal year and patient district."""
    t = warehouse(spark, source)
    g = _district_procedure_groups(t)
    return rank_within(g, ["fiscal_year", "district_code"], "total_amt", "surgery_code", "amount_rank").select(
        "fiscal_year", "state_name", "district_code", "surgery_code", "cases", "total_amt", "amount_rank")


def district_procedure_count_rank(spark: SparkSession, source) -> DataFrame:
    """Approved-case counts per procedure, ranked by count within each fiscal
    year and patient district."""
    t = warehouse(spark, source)
    g = _district_procedure_groups(t).drop("total_amt")
    return rank_within(g, ["fiscal_year", "district_code"], "cases", "surgery_code", "count_rank").select(
        "fiscal_year", "state_name", "district_code", "surgery_code", "cases", "count_rank")


_GROUPS_SQL = f"""
WITH c AS (SELECT c.case_id, p.district_code, s.loc_name AS state_name, {sql_fy('c.cs_apprv_rej_dt')} AS fiscal_year,
                  CASE WHEN c.tot_pckg_amt > 450000 THEN c.case_ceo_aprv_amt
                       WHEN c.tot_pckg_amt <= 450000 THEN c.case_trust_aprv_amt END AS utilised
           FROM cases c LEFT JOIN patients p ON p.patient_id = c.case_patient_no
           LEFT JOIN locations d ON d.loc_id = p.district_code LEFT JOIN locations s ON s.loc_id = d.loc_parnt_id
           WHERE c.cs_apprv_rej_dt IS NOT NULL AND c.case_id IN ({_APPROVED_SQL})),
r AS (SELECT DISTINCT c.*, l.surgery_code FROM c JOIN case_lines l ON l.case_id = c.case_id),
g AS (SELECT fiscal_year, state_name, district_code, surgery_code, count(*) AS cases,
             CAST(sum(utilised) AS DECIMAL(28,2)) AS total_amt FROM r GROUP BY 1, 2, 3, 4)
"""

DISTRICT_PROCEDURE_AMOUNT_RANK_SQL = _GROUPS_SQL + """
SELECT *, CAST(row_number() OVER (PARTITION BY fiscal_year, district_code
                                  ORDER BY total_amt DESC NULLS LAST, surgery_code) AS INTEGER) AS amount_rank FROM g
"""

DISTRICT_PROCEDURE_COUNT_RANK_SQL = _GROUPS_SQL + """
SELECT fiscal_year, state_name, district_code, surgery_code, cases,
       CAST(row_number() OVER (PARTITION BY fiscal_year, district_code ORDER BY cases DESC, surgery_code) AS INTEGER)
         AS count_rank FROM g
"""
