"""Whole-lifecycle case table: one row per case and active procedure line.

Every milestone of a case (preauth raised, forwarded, approved, registration,
surgery, discharge, claim submitted, approved and paid, and the patient's
hospital registration) gets a 0/1 flag, its date and an April-March fiscal
year, month name and fiscal quarter, each read from that same date. Case
amounts sit on the first line of the case only (lines ordered by procedure
code and line time), so sums over the table count each case once; the per
line columns carry the amounts as they are for filtering.

Plan: the action log is read once, filtered to the few codes used, and
reduced to one row per case by a grouped aggregate (partial aggregation
before the shuffle). Cases, lines and that aggregate all join on case_id;
patients join on their own key; hospitals, catalogue and locations are small
fixed tables that Spark broadcasts when their size is under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import fiscal_quarter, fiscal_year, key_parent
from casewise.operators.latest import current_version
from casewise.operators.locations import district_and_state
from casewise.operators.measures import count_once
from casewise.plans._sql import sql_fy
from casewise.sources import warehouse

# Action codes read from the log: preauth top-up approval (its amount replaces
# the approved package amount for packages of at least the limit), the claim
# approval step and the claim payment.
TOP_UP_CODE = "CD215"
TOP_UP_LIMIT = 200000
CLAIM_APPROVED_CODE = "CD1185"
CLAIM_PAID_CODE = "CD1102"

# Claim amount bands in lakhs (one lakh = 100,000 rupees): label and inclusive
# upper bound; the first band is below 50,000, the last has no bound.
CLAIM_AMOUNT_BANDS = [
    ("0 to 0.5 Lakh", 50000, False),
    ("0.5 to 1 Lakh", 100000, True),
    ("1 to 1.5 Lakhs", 150000, True),
    ("1.5 to 2 Lakhs", 200000, True),
    ("2 to 2.5 Lakhs", 250000, True),
    ("2.5 to 3 Lakhs", 300000, True),
    ("3 to 3.5 Lakhs", 350000, True),
    ("3.5 to 4 Lakhs", 400000, True),
    ("4 to 4.5 Lakhs", 450000, True),
    ("4.5 to 5 Lakhs", 500000, True),
    ("5 to 10 Lakhs", 1000000, True),
    ("Above 10 Lakhs", None, True),
]

SCHEME_TYPES = {"CD501": "EHS", "CD502": "WJHS"}

CASE_AMOUNTS = ["preauth_initiated_amount", "preauth_approved_amount", "claim_submitted_amount",
                "claim_approved_amount", "claim_paid_amount"]

# (output prefix, date column) of the ten milestones with fiscal periods.
PERIODS = [
    ("preauth_initiated", "preauth_initiated_date"),
    ("preauth_forwarded", "preauth_forwarded_date"),
    ("preauth_approved", "preauth_approved_date"),
    ("case_regn", "case_regn_date"),
    ("case_surgery", "case_surgery_date"),
    ("case_discharge", "case_discharge_date"),
    ("claim_submitted", "claim_submitted_date"),
    ("claim_approved", "claim_approved_date"),
    ("claim_paid", "claim_paid_date"),
    ("reg_hosp", "patient_hosp_reg_date"),
]


def claim_amount_band(x: Column) -> Column:
    expr = None
    for label, upper, inclusive in CLAIM_AMOUNT_BANDS:
        cond = x.isNotNull() if upper is None else (x <= upper if inclusive else x < upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def with_periods(df: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``<prefix>_fy``, ``<prefix>_month`` and ``<prefix>_quarter`` of each date."""
    cols = {}
    for prefix, date_col in periods:
        cols[f"{prefix}_fy"] = fiscal_year(date_col)
        cols[f"{prefix}_month"] = F.date_format(F.col(date_col), "MMMM")
        cols[f"{prefix}_quarter"] = fiscal_quarter(date_col)
    return df.withColumns(cols)


def case_log_summary(case_audit: DataFrame, approved_codes: DataFrame, top_up_code: str = TOP_UP_CODE,
                     claim_approved_code: str = CLAIM_APPROVED_CODE,
                     claim_paid_code: str = CLAIM_PAID_CODE) -> DataFrame:
    """One row per case with a logged action of interest: approved flag
    (any code of ``approved_codes``), latest claim approval and payment times
    and the amount of the latest top-up approval (largest amount among ties)."""
    flagged = approved_codes.select("act_id").distinct().withColumn("_approved", F.lit(1))
    log = (case_audit.select("case_id", "act_id", "crt_dt", "apprv_amt")
           .join(flagged, "act_id", "left"))
    wanted = F.col("_approved").isNotNull() | F.col("act_id").isin(top_up_code, claim_approved_code, claim_paid_code)
    top_up = F.when(F.col("act_id") == top_up_code, F.struct("crt_dt", "apprv_amt"))
    return (log.filter(wanted).groupBy("case_id").agg(
        F.max(F.coalesce("_approved", F.lit(0))).alias("is_approved"),
        F.max(F.when(F.col("act_id") == claim_approved_code, F.col("crt_dt"))).alias("_claim_approved_at"),
        F.max(F.when(F.col("act_id") == claim_paid_code, F.col("crt_dt"))).alias("_claim_paid_at"),
        F.max(F.when(F.col("act_id") == top_up_code, F.lit(1))).alias("_has_top_up"),
        F.max(top_up).alias("_top_up"))
        .select("case_id", "is_approved", "_claim_approved_at", "_claim_paid_at", "_has_top_up",
                F.col("_top_up.apprv_amt").alias("_top_up_amt")))


def case_lifecycle_wide(spark: SparkSession, source, top_up_code: str = TOP_UP_CODE,
                        claim_approved_code: str = CLAIM_APPROVED_CODE,
                        claim_paid_code: str = CLAIM_PAID_CODE) -> DataFrame:
    """The whole-lifecycle table described in the module docstring."""
    t = warehouse(spark, source)
    approved_codes = (t.status_groups.filter(F.col("group_id") == "CD17")
                      .select(F.col("status_id").alias("act_id")))
    log = case_log_summary(t.case_audit, approved_codes, top_up_code, claim_approved_code, claim_paid_code)

    cases = t.cases.select("case_id", "case_hosp_code", "case_patient_no", "case_status", "patient_scheme",
                           "lst_upd_dt", "case_regn_date", "cs_preauth_dt", "cs_dt_pre_auth", "cs_apprv_rej_dt",
                           "cs_surg_dt", "cs_dis_dt", "clm_sub_dt", "tot_pckg_amt", "pck_appv_amt",
                           "cs_clm_bill_amt", "cs_cl_amount")
    lines = (t.case_lines.filter(F.col("activeyn") == "Y")
             .select("case_id", F.col("dis_main_code").alias("speciality_code"),
                     F.col("surgery_code").alias("procedure_code"), F.col("icd_amt").alias("line_amount"),
                     F.col("crt_dt").alias("therapy_raised_date"))
             .distinct())
    catalogue = current_version(t.procedures, tiebreak="surgery_sk").select(
        F.col("surgery_id").alias("procedure_code"), F.col("surgery_desc").alias("procedure_name"),
        F.col("surgery_amt").alias("catalogue_amount"))
    patients = t.patients.select(
        F.col("patient_id").alias("case_patient_no"), F.col("ration_card_no").alias("patient_card_no"),
        key_parent("ration_card_no").alias("family_card_no"),
        F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")).alias("patient_name"),
        F.when(F.col("patient_ipop") == "IP", "In Patient").when(F.col("patient_ipop") == "OP", "Out Patient")
        .alias("patient_type"),
        F.when(F.col("gender").isin("M", "Male"), "Male").when(F.col("gender").isin("F", "Female"), "Female")
        .alias("patient_gender"),
        F.col("age").alias("patient_age"), F.col("district_code").alias("patient_district_code"),
        F.col("reg_hosp_date").alias("patient_hosp_reg_date"))
    hospitals = t.hospitals.select(
        F.col("hosp_id").alias("case_hosp_code"), "hosp_name",
        F.when(F.col("hosp_type") == "C", "Corporate").when(F.col("hosp_type") == "G", "Government")
        .alias("hospital_type"), "govt_hosp_type", F.col("dist_id").alias("hosp_district_code"),
        F.col("isactive_ap").alias("hosp_status"), "hosp_empnl_date")
    hosp_geo = district_and_state(t.locations, "hosp_district_code", "hospital_district_name",
                                  "hospital_state_name")
    pat_geo = district_and_state(t.locations, "patient_district_code", "patient_district_name",
                                 "patient_state_name")

    approved = F.coalesce(F.col("is_approved"), F.lit(0)) == 1
    claim_approved = F.col("_claim_approved_at").isNotNull() | F.coalesce(
        F.col("case_status").isin(claim_approved_code, claim_paid_code), F.lit(False))
    claim_paid = F.col("_claim_paid_at").isNotNull() | F.coalesce(F.col("case_status") == claim_paid_code,
                                                                  F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    # Case-grain work first, while rows are still partitioned by case_id: the
    # count-once window then needs no shuffle of its own.
    core = (cases.join(log, "case_id", "left").join(lines, "case_id", "left")
            .join(catalogue, "procedure_code", "left")
            .select(
        "case_id", "speciality_code", "procedure_code", "procedure_name",
        F.coalesce("line_amount", "catalogue_amount").alias("procedure_defined_amount"), "therapy_raised_date",
        F.coalesce(F.create_map(*[F.lit(x) for kv in SCHEME_TYPES.items() for x in kv])[F.col("patient_scheme")],
                   F.lit("")).alias("patient_scheme_type"),
        "case_status", F.col("lst_upd_dt").alias("case_latest_update_date"),
        F.col("cs_preauth_dt").isNotNull().cast("int").alias("is_preauth_initiated"),
        F.col("cs_preauth_dt").alias("preauth_initiated_date"),
        F.col("tot_pckg_amt").alias("preauth_initiated_amount"),
        F.col("cs_dt_pre_auth").isNotNull().cast("int").alias("is_preauth_forwarded"),
        F.col("cs_dt_pre_auth").alias("preauth_forwarded_date"),
        approved.cast("int").alias("is_preauth_approved"),
        F.when(approved, F.col("cs_apprv_rej_dt")).alias("preauth_approved_date"),
        F.when((F.col("tot_pckg_amt") >= TOP_UP_LIMIT) & (F.col("_has_top_up") == 1), F.col("_top_up_amt"))
        .otherwise(F.col("pck_appv_amt")).alias("preauth_approved_amount"),
        "case_regn_date", F.col("cs_surg_dt").alias("case_surgery_date"),
        F.col("cs_dis_dt").alias("case_discharge_date"),
        F.col("clm_sub_dt").isNotNull().cast("int").alias("is_claim_submitted"),
        F.col("clm_sub_dt").alias("claim_submitted_date"),
        F.col("cs_clm_bill_amt").alias("claim_submitted_amount"),
        claim_approved.cast("int").alias("is_claim_approved"),
        F.when(F.col("_claim_approved_at").isNotNull(), F.col("_claim_approved_at"))
        .when(F.col("case_status") == claim_approved_code, F.col("lst_upd_dt")).alias("claim_approved_date"),
        F.when(claim_approved, F.col("cs_cl_amount")).otherwise(zero).alias("claim_approved_amount"),
        claim_paid.cast("int").alias("is_claim_paid"),
        F.when(F.col("_claim_paid_at").isNotNull(), F.col("_claim_paid_at"))
        .when(F.col("case_status") == claim_paid_code, F.col("lst_upd_dt")).alias("claim_paid_date"),
        F.col("cs_cl_amount").alias("claim_paid_amount"),
        claim_amount_band(F.col("cs_cl_amount")).alias("claim_amount_band"),
        "case_patient_no", "case_hosp_code"))
    core = core.withColumns({f"case_{m}": F.col(m) for m in CASE_AMOUNTS})
    line_order = [F.col(c).asc_nulls_last() for c in
                  ("procedure_code", "therapy_raised_date", "speciality_code", "procedure_defined_amount")]
    core = count_once(core, ["case_id"], line_order, [f"case_{m}" for m in CASE_AMOUNTS], fill=0)

    rows = (core.join(patients, "case_patient_no", "left").join(pat_geo, "patient_district_code", "left")
            .join(hospitals, "case_hosp_code", "left").join(hosp_geo, "hosp_district_code", "left"))
    once = [f"case_{m}" for m in CASE_AMOUNTS]
    first = [c for c in core.columns if c not in ("case_patient_no", "case_hosp_code", *once)]
    rows = rows.select(
        *first,
        "case_patient_no", "patient_card_no", "family_card_no", "patient_name", "patient_type", "patient_gender",
        "patient_age", "patient_district_code", "patient_district_name", "patient_state_name",
        "patient_hosp_reg_date",
        "case_hosp_code", "hosp_name", "hospital_type", "govt_hosp_type", "hosp_district_code",
        "hospital_district_name", "hospital_state_name", "hosp_status", "hosp_empnl_date", *once)
    rows = with_periods(rows, PERIODS)
    return rows.select(*[c for c in rows.columns if c not in once], *once)


def _sql_periods() -> str:
    parts = []
    for prefix, date_col in PERIODS:
        q = f"(((month({date_col}) + 8) % 12) // 3 + 1)"
        parts.append(f"{sql_fy(date_col)} AS {prefix}_fy, strftime({date_col}, '%B') AS {prefix}_month, "
                     f"CASE WHEN {date_col} IS NOT NULL THEN 'Q' || CAST({q} AS VARCHAR) END AS {prefix}_quarter")
    return ",\n       ".join(parts)


def _sql_band(x: str) -> str:
    parts = []
    for label, upper, inclusive in CLAIM_AMOUNT_BANDS:
        cond = f"{x} IS NOT NULL" if upper is None else f"{x} {'<=' if inclusive else '<'} {upper}"
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


CASE_LIFECYCLE_WIDE_SQL = f"""
WITH log AS (
  SELECT a.case_id,
         max(CASE WHEN g.status_id IS NOT NULL THEN 1 ELSE 0 END) AS is_approved,
         max(CASE WHEN a.act_id = '{CLAIM_APPROVED_CODE}' THEN a.crt_dt END) AS claim_approved_at,
         max(CASE WHEN a.act_id = '{CLAIM_PAID_CODE}' THEN a.crt_dt END) AS claim_paid_at,
         max(CASE WHEN a.act_id = '{TOP_UP_CODE}' THEN 1 END) AS has_top_up,
         arg_max(a.apprv_amt, (a.crt_dt, a.apprv_amt)) FILTER (WHERE a.act_id = '{TOP_UP_CODE}') AS top_up_amt
  FROM case_audit a
  LEFT JOIN (SELECT DISTINCT status_id FROM status_groups WHERE group_id = 'CD17') g ON g.status_id = a.act_id
  GROUP BY a.case_id),
lines AS (SELECT DISTINCT case_id, dis_main_code AS speciality_code, surgery_code AS procedure_code,
                 icd_amt AS line_amount, crt_dt AS therapy_raised_date
          FROM case_lines WHERE activeyn = 'Y'),
cat AS (SELECT surgery_id, surgery_desc, surgery_amt FROM (
          SELECT *, row_number() OVER (PARTITION BY surgery_id ORDER BY cr_dt DESC, surgery_sk DESC) AS r
          FROM procedures) WHERE r = 1),
base AS (
SELECT c.case_id, l.speciality_code, l.procedure_code, cat.surgery_desc AS procedure_name,
       coalesce(l.line_amount, cat.surgery_amt) AS procedure_defined_amount, l.therapy_raised_date,
       CASE c.patient_scheme WHEN 'CD501' THEN 'EHS' WHEN 'CD502' THEN 'WJHS' ELSE '' END AS patient_scheme_type,
       c.case_status, c.lst_upd_dt AS case_latest_update_date,
       CAST(c.cs_preauth_dt IS NOT NULL AS INTEGER) AS is_preauth_initiated,
       c.cs_preauth_dt AS preauth_initiated_date, c.tot_pckg_amt AS preauth_initiated_amount,
       CAST(c.cs_dt_pre_auth IS NOT NULL AS INTEGER) AS is_preauth_forwarded,
       c.cs_dt_pre_auth AS preauth_forwarded_date,
       CAST(coalesce(log.is_approved, 0) = 1 AS INTEGER) AS is_preauth_approved,
       CASE WHEN coalesce(log.is_approved, 0) = 1 THEN c.cs_apprv_rej_dt END AS preauth_approved_date,
       CASE WHEN c.tot_pckg_amt >= {TOP_UP_LIMIT} AND log.has_top_up = 1 THEN log.top_up_amt
            ELSE c.pck_appv_amt END AS preauth_approved_amount,
       c.case_regn_date, c.cs_surg_dt AS case_surgery_date, c.cs_dis_dt AS case_discharge_date,
       CAST(c.clm_sub_dt IS NOT NULL AS INTEGER) AS is_claim_submitted, c.clm_sub_dt AS claim_submitted_date,
       c.cs_clm_bill_amt AS claim_submitted_amount,
       CAST(coalesce(log.claim_approved_at IS NOT NULL OR c.case_status IN ('{CLAIM_APPROVED_CODE}', '{CLAIM_PAID_CODE}'),
                     false) AS INTEGER) AS is_claim_approved,
       CASE WHEN log.claim_approved_at IS NOT NULL THEN log.claim_approved_at
            WHEN c.case_status = '{CLAIM_APPROVED_CODE}' THEN c.lst_upd_dt END AS claim_approved_date,
       CASE WHEN log.claim_approved_at IS NOT NULL OR c.case_status IN ('{CLAIM_APPROVED_CODE}', '{CLAIM_PAID_CODE}')
            THEN c.cs_cl_amount ELSE 0 END::DECIMAL(18,2) AS claim_approved_amount,
       CAST(coalesce(log.claim_paid_at IS NOT NULL OR c.case_status = '{CLAIM_PAID_CODE}', false) AS INTEGER)
         AS is_claim_paid,
       CASE WHEN log.claim_paid_at IS NOT NULL THEN log.claim_paid_at
            WHEN c.case_status = '{CLAIM_PAID_CODE}' THEN c.lst_upd_dt END AS claim_paid_date,
       c.cs_cl_amount AS claim_paid_amount, {_sql_band('c.cs_cl_amount')} AS claim_amount_band,
       c.case_patient_no, p.ration_card_no AS patient_card_no,
       CASE WHEN p.ration_card_no IS NULL THEN NULL WHEN strpos(p.ration_card_no, '/') > 0
            THEN substr(p.ration_card_no, 1, strpos(p.ration_card_no, '/') - 1) ELSE p.ration_card_no END
         AS family_card_no,
       concat_ws(' ', trim(p.first_name), trim(p.last_name)) AS patient_name,
       CASE p.patient_ipop WHEN 'IP' THEN 'In Patient' WHEN 'OP' THEN 'Out Patient' END AS patient_type,
       CASE WHEN p.gender IN ('M', 'Male') THEN 'Male' WHEN p.gender IN ('F', 'Female') THEN 'Female' END
         AS patient_gender,
       p.age AS patient_age, p.district_code AS patient_district_code, pd.loc_name AS patient_district_name,
       ps.loc_name AS patient_state_name, p.reg_hosp_date AS patient_hosp_reg_date,
       c.case_hosp_code, h.hosp_name,
       CASE h.hosp_type WHEN 'C' THEN 'Corporate' WHEN 'G' THEN 'Government' END AS hospital_type,
       h.govt_hosp_type, h.dist_id AS hosp_district_code, hd.loc_name AS hospital_district_name,
       hs.loc_name AS hospital_state_name, h.isactive_ap AS hosp_status, h.hosp_empnl_date
FROM cases c LEFT JOIN log ON log.case_id = c.case_id LEFT JOIN lines l ON l.case_id = c.case_id
LEFT JOIN cat ON cat.surgery_id = l.procedure_code
LEFT JOIN patients p ON p.patient_id = c.case_patient_no
LEFT JOIN locations pd ON pd.loc_id = p.district_code LEFT JOIN locations ps ON ps.loc_id = pd.loc_parnt_id
LEFT JOIN hospitals h ON h.hosp_id = c.case_hosp_code
LEFT JOIN locations hd ON hd.loc_id = h.dist_id LEFT JOIN locations hs ON hs.loc_id = hd.loc_parnt_id)
SELECT * EXCLUDE (rn),
       {_sql_periods()},
       CASE WHEN rn = 1 THEN preauth_initiated_amount ELSE 0 END::DECIMAL(18,2) AS case_preauth_initiated_amount,
       CASE WHEN rn = 1 THEN preauth_approved_amount ELSE 0 END::DECIMAL(18,2) AS case_preauth_approved_amount,
       CASE WHEN rn = 1 THEN claim_submitted_amount ELSE 0 END::DECIMAL(18,2) AS case_claim_submitted_amount,
       CASE WHEN rn = 1 THEN claim_approved_amount ELSE 0 END::DECIMAL(18,2) AS case_claim_approved_amount,
       CASE WHEN rn = 1 THEN claim_paid_amount ELSE 0 END::DECIMAL(18,2) AS case_claim_paid_amount
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY procedure_code NULLS LAST,
                                   therapy_raised_date NULLS LAST, speciality_code NULLS LAST,
                                   procedure_defined_amount NULLS LAST) AS rn FROM base)
"""


def claim_amount_band_counts(spark: SparkSession, source) -> DataFrame:
    """Paid claims per fiscal year of payment and claim-amount band (lakh
    bands, with a sort ordinal): number of cases and amount paid, each case
    counted once; every band of a year with payments is listed, empty ones
    with zeros. Counts are partially aggregated before the shuffle; the year x
    band spine comes from exploding the fixed band list on each year (no
    join of two tables without a key)."""
    t = warehouse(spark, source)
    paid = t.cases.filter(F.col("payment_sent_date").isNotNull() & F.col("cs_cl_amount").isNotNull()).select(
        fiscal_year("payment_sent_date").alias("payment_fy"), claim_amount_band(F.col("cs_cl_amount")).alias("band"),
        "cs_cl_amount")
    counts = paid.groupBy("payment_fy", "band").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("cs_cl_amount").cast("decimal(18,2)").alias("paid_amount"))
    bands = F.array(*[F.struct(F.lit(label).alias("band"), F.lit(i).alias("band_order"))
                      for i, (label, _, _) in enumerate(CLAIM_AMOUNT_BANDS, start=1)])
    spine = (paid.select("payment_fy").distinct().select("payment_fy", F.explode(bands).alias("_b"))
             .select("payment_fy", "_b.band", "_b.band_order"))
    return spine.join(counts, ["payment_fy", "band"], "left").select(
        "payment_fy", "band", "band_order", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        F.coalesce("paid_amount", F.lit(0).cast("decimal(18,2)")).alias("paid_amount"))


CLAIM_AMOUNT_BAND_COUNTS_SQL = f"""
WITH paid AS (SELECT {sql_fy('payment_sent_date')} AS payment_fy, {_sql_band('cs_cl_amount')} AS band, cs_cl_amount
              FROM cases WHERE payment_sent_date IS NOT NULL AND cs_cl_amount IS NOT NULL),
bands(band, band_order) AS (VALUES {', '.join(f"('{label}', {i})" for i, (label, _, _) in enumerate(CLAIM_AMOUNT_BANDS, start=1))}),
spine AS (SELECT y.payment_fy, b.band, b.band_order FROM (SELECT DISTINCT payment_fy FROM paid) y CROSS JOIN bands b),
c AS (SELECT payment_fy, band, count(*) AS n, sum(cs_cl_amount) AS s FROM paid GROUP BY ALL)
SELECT s.payment_fy, s.band, s.band_order, CAST(coalesce(c.n, 0) AS BIGINT) AS cases,
       CAST(coalesce(c.s, 0) AS DECIMAL(18,2)) AS paid_amount
FROM spine s LEFT JOIN c ON c.payment_fy = s.payment_fy AND c.band = s.band
"""
