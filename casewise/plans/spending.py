"""What treatment costs: paid claims with subtotals, and hospitals against average prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import fiscal_year
from casewise.operators.status import keep_cases, reached_group
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy
from casewise.sources import warehouse

LEVELS = ["fiscal_year", "state_id", "district_id", "speciality"]


def claims_spend_rollup(spark: SparkSession, source) -> DataFrame:
    """Paid claims by year of payment, state and district of the hospital, and speciality, with four levels of subtotals.

    ``level`` tells how many of these columns a row is for, so that a group
    whose value is unknown and a subtotal stay apart. Patients are counted
    once within each row's group. Claims are added up per patient before the
    subtotals are formed.
    """
    t = warehouse(spark, source)
    hospitals = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), F.col("dist_id").alias("district_id"))
    states = t.locations.select(F.col("loc_id").alias("district_id"), F.col("loc_parnt_id").alias("state_id"))
    paid = (t.cases.where(F.col("payment_sent_date").isNotNull())
            .select("case_hosp_code", "case_patient_no", F.col("cs_dis_main_code").alias("speciality"), "cs_cl_amount",
                    fiscal_year("payment_sent_date").alias("fiscal_year"))
            .join(hospitals, "case_hosp_code", "left").join(states, "district_id", "left"))
    each = paid.groupBy(*LEVELS, "case_patient_no").agg(F.count(F.lit(1)).alias("_cases"), F.sum("cs_cl_amount").alias("_paid"))
    level = F.lit(len(LEVELS)) - F.bit_count(F.grouping_id())
    return each.rollup(*LEVELS).agg(
        level.cast("int").alias("level"), F.sum("_cases").alias("cases"), F.countDistinct("case_patient_no").alias("patients"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(28,2)").alias("paid_amt")).select(
        "level", *LEVELS, "cases", "patients", "paid_amt")


CLAIMS_SPEND_ROLLUP_SQL = f"""
WITH paid AS (
  SELECT {sql_fy('payment_sent_date')} AS fiscal_year, l.loc_parnt_id AS state_id, h.dist_id AS district_id,
         c.cs_dis_main_code AS speciality, c.case_patient_no, coalesce(c.cs_cl_amount, 0) AS amount
  FROM cases c LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code LEFT JOIN locations l ON l.loc_id = h.dist_id
  WHERE c.payment_sent_date IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT {n}::INTEGER AS level, " + ", ".join(c if i < n else f"NULL::VARCHAR AS {c}" for i, c in enumerate(LEVELS))
    + ", count(*) AS cases, count(DISTINCT case_patient_no) AS patients, sum(amount)::DECIMAL(28,2) AS paid_amt FROM paid"
    + (" GROUP BY " + ", ".join(LEVELS[:n]) if n else " HAVING count(*) > 0") for n in range(len(LEVELS) + 1))


def hospital_price_index(spark: SparkSession, source) -> DataFrame:
    """Approved amounts per hospital and fiscal year of approval against the average price of the same procedures.

    ``expected_amt`` is what the hospital's lines would cost at the average of
    all hospitals, so its mix of procedures doesn't count; an index above 1
    means dearer than average. Lines that repeat another in all columns count once.
    """
    t = warehouse(spark, source)
    cases = keep_cases(t.cases.where(F.col("cs_apprv_rej_dt").isNotNull()), reached_group(t, R.APPROVED_GROUP)).select(
        "case_id", F.col("case_hosp_code").alias("hosp_id"), fiscal_year("cs_apprv_rej_dt").alias("fiscal_year"))
    lines = t.case_lines.where("activeyn = 'Y' AND icd_amt IS NOT NULL").distinct()
    sums = (lines.join(cases, "case_id").groupBy("hosp_id", "fiscal_year", "surgery_code")
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum("icd_amt").alias("_amt")))
    prices = sums.groupBy("fiscal_year", "surgery_code").agg(
        (F.sum("_amt").cast("double") / F.sum("_lines")).alias("_price"))
    out = sums.join(prices, ["fiscal_year", "surgery_code"]).groupBy("hosp_id", "fiscal_year").agg(
        F.sum("_lines").alias("line_count"), F.sum("_amt").cast("decimal(28,2)").alias("observed_amt"),
        F.sum(F.col("_lines") * F.col("_price")).alias("expected_amt"))
    index = F.when(F.col("expected_amt") != 0, F.col("observed_amt").cast("double") / F.col("expected_amt"))
    return out.withColumn("price_index", index)


HOSPITAL_PRICE_INDEX_SQL = f"""
WITH lines AS (
  SELECT c.case_hosp_code AS hosp_id, {sql_fy('c.cs_apprv_rej_dt')} AS fiscal_year, l.surgery_code, l.icd_amt
  FROM (SELECT DISTINCT * FROM case_lines) l JOIN cases c USING (case_id)
  WHERE l.activeyn = 'Y' AND l.icd_amt IS NOT NULL AND c.cs_apprv_rej_dt IS NOT NULL AND c.case_id IN (
    SELECT case_id FROM case_audit WHERE act_id IN (SELECT status_id FROM status_groups WHERE group_id = '{R.APPROVED_GROUP}'))),
priced AS (SELECT *, avg(icd_amt) OVER (PARTITION BY fiscal_year, surgery_code) AS price FROM lines)
SELECT hosp_id, fiscal_year, count(*) AS line_count, sum(icd_amt)::DECIMAL(28,2) AS observed_amt, sum(price) AS expected_amt,
       CASE WHEN sum(price) <> 0 THEN sum(icd_amt)::DOUBLE / sum(price) END AS price_index
FROM priced GROUP BY hosp_id, fiscal_year
"""
