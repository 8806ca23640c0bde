"""Backlog reports: what is waiting, in which queue, for how long.

Matrices count one scheme's open items per waiting bucket and queue (always
one row per bucket); detail registers list the open items of active
hospitals per procedure line; the pending-claims registers add ageing
buckets, SLA classes and registry flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import code_owner, fiscal_year, key_child_number, key_parent
from casewise.operators.backlog import backlog_matrix, hour_bucket, waiting_hours, week_bucket
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy, sql_hours, sql_list, sql_owner_case, ts
from casewise.sources import warehouse


def _preauth_owner(labels: dict[str, str] | None = None):
    labels = labels or {k: k for k in R.PREAUTH_OWNERS}
    owners = {labels[k]: v for k, v in R.PREAUTH_OWNERS.items()}
    eo_rule = ((F.col("case_status") == R.PREAUTH_EO_CODE) & (F.col("tot_pckg_amt") >= R.PREAUTH_EO_LIMIT),
               labels["eo"])
    # EO's own codes come first in the chain, the CD8 amount rule after them.
    return code_owner("case_status", owners, [eo_rule])


def _aged(df: DataFrame, owner_expr, as_of, since: str = "lst_upd_dt") -> DataFrame:
    return df.withColumn("owner", owner_expr).filter(F.col("owner").isNotNull()).withColumn(
        "pending_hours", waiting_hours(since, as_of))


def _days(hours_col: str = "pending_hours", digits: int = 0):
    return F.round(F.col(hours_col).cast("double") / 24.0, digits)


def _active_hospitals(tables) -> DataFrame:
    return tables.hospitals.filter(F.col("isactive_ap") == "Y").select(F.col("hosp_id").alias("case_hosp_code"))


def _with_lines(df: DataFrame, case_lines: DataFrame) -> DataFrame:
    """One row per case line, or one row with NULL surgery_code for a case without lines."""
    return df.join(case_lines.select("case_id", "surgery_code"), "case_id", "left")


# ---------------------------------------------------------------- preauth

def preauth_backlog_matrix(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF,
                           scheme: str = "CD501") -> DataFrame:
    """Preauth backlog of one scheme: three hour buckets x six queues plus the
    hospital-side (Medco, Mithra) and trust-side (PEX, PPD, PTD, EO) subtotals."""
    t = warehouse(spark, source)
    cases = t.cases.filter(F.col("patient_scheme") == scheme).select("case_status", "tot_pckg_amt", "lst_upd_dt")
    aged = _aged(cases, _preauth_owner(), as_of).withColumn(
        "waiting_bucket", hour_bucket(F.col("pending_hours"), R.HOUR_BUCKETS))
    return backlog_matrix(
        spark, aged, "waiting_bucket", R.HOUR_BUCKETS, "owner",
        {"medco": "medco", "mithra": "mithra", "pex": "pex", "ppd": "ppd", "ptd": "ptd", "eo": "eo"},
        {"hospital_total": ["medco", "mithra"], "trust_total": ["pex", "ppd", "ptd", "eo"]},
    ).select("waiting_bucket", "medco", "mithra", "hospital_total", "pex", "ppd", "ptd", "eo", "trust_total")


_PREAUTH_OWNER_SQL = sql_owner_case("case_status", R.PREAUTH_OWNERS, [
    (f"case_status = '{R.PREAUTH_EO_CODE}' AND tot_pckg_amt >= {R.PREAUTH_EO_LIMIT}", "eo")])
_HOUR_BUCKET_SQL = "CASE WHEN h < 12 THEN '<12 hrs' WHEN h <= 24 THEN '12 to 24 hrs' ELSE '>24 hrs' END"
_WEEK_BUCKET_SQL = "CASE WHEN d <= 7 THEN '<= 7 days' ELSE '> 7 days' END"

PREAUTH_BACKLOG_MATRIX_SQL = f"""
WITH aged AS (
  SELECT {_PREAUTH_OWNER_SQL} AS owner, {sql_hours('lst_upd_dt', ts(R.DEFAULT_AS_OF))} AS h
  FROM cases WHERE patient_scheme = 'CD501'),
b AS (SELECT owner, {_HOUR_BUCKET_SQL} AS waiting_bucket FROM aged WHERE owner IS NOT NULL),
spine(waiting_bucket, ord) AS (VALUES ('<12 hrs', 1), ('12 to 24 hrs', 2), ('>24 hrs', 3)),
c AS (
  SELECT s.waiting_bucket, s.ord,
    CAST(count(*) FILTER (WHERE owner = 'medco') AS BIGINT) AS medco,
    CAST(count(*) FILTER (WHERE owner = 'mithra') AS BIGINT) AS mithra,
    CAST(count(*) FILTER (WHERE owner = 'pex') AS BIGINT) AS pex,
    CAST(count(*) FILTER (WHERE owner = 'ppd') AS BIGINT) AS ppd,
    CAST(count(*) FILTER (WHERE owner = 'ptd') AS BIGINT) AS ptd,
    CAST(count(*) FILTER (WHERE owner = 'eo') AS BIGINT) AS eo
  FROM spine s LEFT JOIN b ON b.waiting_bucket = s.waiting_bucket GROUP BY s.waiting_bucket, s.ord)
SELECT waiting_bucket, medco, mithra, medco + mithra AS hospital_total, pex, ppd, ptd, eo,
       pex + ppd + ptd + eo AS trust_total
FROM c ORDER BY ord
"""


def preauth_backlog_details(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Open preauths of active hospitals (all schemes), one row per procedure line."""
    t = warehouse(spark, source)
    cases = t.cases.select("case_id", "case_hosp_code", "case_status", "tot_pckg_amt", "lst_upd_dt").join(
        _active_hospitals(t), "case_hosp_code", "left_semi")
    aged = _aged(cases, _preauth_owner(R.PREAUTH_OWNER_LABELS), as_of)
    return _with_lines(aged, t.case_lines).select(
        "case_id", "surgery_code", F.col("owner").alias("preauth_pending_by"),
        F.col("pending_hours").cast("bigint").alias("pending_hours"),
        _days().cast("bigint").alias("pending_days"),
        hour_bucket(F.col("pending_hours"), R.HOUR_BUCKETS).alias("waiting_bucket"))


PREAUTH_BACKLOG_DETAILS_SQL = f"""
WITH aged AS (
  SELECT c.case_id, {sql_owner_case('case_status', {R.PREAUTH_OWNER_LABELS[k]: v for k, v in R.PREAUTH_OWNERS.items()},
                                    [(f"case_status = 'CD8' AND tot_pckg_amt >= 200000", 'EO')])} AS owner,
         {sql_hours('lst_upd_dt', ts(R.DEFAULT_AS_OF))} AS h
  FROM cases c JOIN hospitals hp ON hp.hosp_id = c.case_hosp_code AND hp.isactive_ap = 'Y')
SELECT a.case_id, l.surgery_code, owner AS preauth_pending_by, CAST(h AS BIGINT) AS pending_hours,
       CAST(round(h / 24.0) AS BIGINT) AS pending_days, {_HOUR_BUCKET_SQL} AS waiting_bucket
FROM aged a LEFT JOIN case_lines l ON l.case_id = a.case_id
WHERE owner IS NOT NULL
"""


# ---------------------------------------------------------------- claims (employees' scheme)

def claims_backlog_matrix(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF,
                          scheme: str = "CD501") -> DataFrame:
    """Claim backlog of one scheme: two week buckets x eight queues, the trust
    total (every queue but MEDCO) and the grand total."""
    t = warehouse(spark, source)
    cases = t.cases.filter(F.col("patient_scheme") == scheme).select("case_status", "lst_upd_dt")
    aged = _aged(cases, code_owner("case_status", R.EHS_CLAIM_OWNERS), as_of).withColumn(
        "waiting_bucket", week_bucket(_days(), R.WEEK_BUCKETS))
    cols = {k.lower(): k for k in R.EHS_CLAIM_OWNERS}
    trust = [c for c in cols if c != "medco"]
    return backlog_matrix(spark, aged, "waiting_bucket", R.WEEK_BUCKETS, "owner", cols,
                          {"trust_total": trust, "grand_total": list(cols)})


CLAIMS_BACKLOG_MATRIX_SQL = f"""
WITH aged AS (
  SELECT {sql_owner_case('case_status', R.EHS_CLAIM_OWNERS)} AS owner,
         round({sql_hours('lst_upd_dt', ts(R.DEFAULT_AS_OF))} / 24.0) AS d
  FROM cases WHERE patient_scheme = 'CD501'),
b AS (SELECT owner, {_WEEK_BUCKET_SQL} AS waiting_bucket FROM aged WHERE owner IS NOT NULL),
spine(waiting_bucket, ord) AS (VALUES ('<= 7 days', 1), ('> 7 days', 2)),
c AS (
  SELECT s.waiting_bucket, s.ord,
    CAST(count(*) FILTER (WHERE owner = 'MEDCO') AS BIGINT) AS medco,
    CAST(count(*) FILTER (WHERE owner = 'CEX') AS BIGINT) AS cex,
    CAST(count(*) FILTER (WHERE owner = 'CPD') AS BIGINT) AS cpd,
    CAST(count(*) FILTER (WHERE owner = 'CTD') AS BIGINT) AS ctd,
    CAST(count(*) FILTER (WHERE owner = 'JEO') AS BIGINT) AS jeo,
    CAST(count(*) FILTER (WHERE owner = 'EO') AS BIGINT) AS eo,
    CAST(count(*) FILTER (WHERE owner = 'EO_COMM') AS BIGINT) AS eo_comm,
    CAST(count(*) FILTER (WHERE owner = 'CEO') AS BIGINT) AS ceo
  FROM spine s LEFT JOIN b ON b.waiting_bucket = s.waiting_bucket GROUP BY s.waiting_bucket, s.ord)
SELECT waiting_bucket, medco, cex, cpd, ctd, jeo, eo, eo_comm, ceo,
       cex + cpd + ctd + jeo + eo + eo_comm + ceo AS trust_total,
       medco + cex + cpd + ctd + jeo + eo + eo_comm + ceo AS grand_total
FROM c ORDER BY ord
"""


def claims_backlog_details(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Open claims of active hospitals (all schemes), one row per procedure line."""
    t = warehouse(spark, source)
    cases = t.cases.select("case_id", "case_hosp_code", "case_status", "lst_upd_dt").join(
        _active_hospitals(t), "case_hosp_code", "left_semi")
    aged = _aged(cases, code_owner("case_status", R.EHS_CLAIM_OWNERS), as_of)
    return _with_lines(aged, t.case_lines).select(
        "case_id", "surgery_code", F.col("owner").alias("claim_pending_by"),
        _days().cast("bigint").alias("pending_days"),
        week_bucket(_days(), R.WEEK_BUCKETS).alias("waiting_bucket"),
        fiscal_year("lst_upd_dt").alias("fiscal_year"))


CLAIMS_BACKLOG_DETAILS_SQL = f"""
WITH aged AS (
  SELECT c.case_id, c.lst_upd_dt, {sql_owner_case('case_status', R.EHS_CLAIM_OWNERS)} AS owner,
         round({sql_hours('lst_upd_dt', ts(R.DEFAULT_AS_OF))} / 24.0) AS d
  FROM cases c JOIN hospitals hp ON hp.hosp_id = c.case_hosp_code AND hp.isactive_ap = 'Y')
SELECT a.case_id, l.surgery_code, owner AS claim_pending_by, CAST(d AS BIGINT) AS pending_days,
       {_WEEK_BUCKET_SQL} AS waiting_bucket, {sql_fy('a.lst_upd_dt')} AS fiscal_year
FROM aged a LEFT JOIN case_lines l ON l.case_id = a.case_id
WHERE owner IS NOT NULL
"""


# ---------------------------------------------------------------- follow-ups

def followup_backlog_matrix(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF,
                            scheme: str = "CD501") -> DataFrame:
    """Follow-up backlog of one scheme: two week buckets x six queues and the total."""
    t = warehouse(spark, source)
    scheme_cases = t.cases.filter(F.col("patient_scheme") == scheme).select("case_id")
    fu = t.followups.select("case_id", "followup_status", "lst_upd_dt").join(scheme_cases, "case_id", "left_semi")
    aged = _aged(fu, code_owner("followup_status", R.FOLLOWUP_OWNERS), as_of).withColumn(
        "waiting_bucket", week_bucket(_days(), R.WEEK_BUCKETS))
    cols = {k.lower(): k for k in R.FOLLOWUP_OWNERS}
    return backlog_matrix(spark, aged, "waiting_bucket", R.WEEK_BUCKETS, "owner", cols, {"total": list(cols)})


FOLLOWUP_BACKLOG_MATRIX_SQL = f"""
WITH aged AS (
  SELECT {sql_owner_case('followup_status', R.FOLLOWUP_OWNERS)} AS owner,
         round({sql_hours('f.lst_upd_dt', ts(R.DEFAULT_AS_OF))} / 24.0) AS d
  FROM followups f WHERE f.case_id IN (SELECT case_id FROM cases WHERE patient_scheme = 'CD501')),
b AS (SELECT owner, {_WEEK_BUCKET_SQL} AS waiting_bucket FROM aged WHERE owner IS NOT NULL),
spine(waiting_bucket, ord) AS (VALUES ('<= 7 days', 1), ('> 7 days', 2)),
c AS (
  SELECT s.waiting_bucket, s.ord,
    CAST(count(*) FILTER (WHERE owner = 'MEDCO') AS BIGINT) AS medco,
    CAST(count(*) FILTER (WHERE owner = 'MITHRA') AS BIGINT) AS mithra,
    CAST(count(*) FILTER (WHERE owner = 'FCX') AS BIGINT) AS fcx,
    CAST(count(*) FILTER (WHERE owner = 'FTD') AS BIGINT) AS ftd,
    CAST(count(*) FILTER (WHERE owner = 'CH') AS BIGINT) AS ch,
    CAST(count(*) FILTER (WHERE owner = 'CEO') AS BIGINT) AS ceo
  FROM spine s LEFT JOIN b ON b.waiting_bucket = s.waiting_bucket GROUP BY s.waiting_bucket, s.ord)
SELECT waiting_bucket, medco, mithra, fcx, ftd, ch, ceo, medco + mithra + fcx + ftd + ch + ceo AS total
FROM c ORDER BY ord
"""


def followup_backlog_details(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Open follow-up claims of active hospitals, one row per procedure line of the case."""
    t = warehouse(spark, source)
    active_cases = t.cases.select("case_id", "case_hosp_code").join(
        _active_hospitals(t), "case_hosp_code", "left_semi").select("case_id")
    fu = t.followups.select("case_followup_id", "case_id", "followup_status", "lst_upd_dt").join(
        active_cases, "case_id", "left_semi")
    aged = _aged(fu, code_owner("followup_status", R.FOLLOWUP_OWNERS), as_of)
    return _with_lines(aged, t.case_lines).select(
        "case_followup_id", key_parent("case_followup_id").alias("parent_case"),
        key_child_number("case_followup_id").alias("followup_no"), "surgery_code",
        F.col("owner").alias("followup_pending_by"), _days().cast("bigint").alias("pending_days"),
        week_bucket(_days(), R.WEEK_BUCKETS).alias("waiting_bucket"))


FOLLOWUP_BACKLOG_DETAILS_SQL = f"""
WITH aged AS (
  SELECT f.case_followup_id, f.case_id, {sql_owner_case('followup_status', R.FOLLOWUP_OWNERS)} AS owner,
         round({sql_hours('f.lst_upd_dt', ts(R.DEFAULT_AS_OF))} / 24.0) AS d
  FROM followups f
  WHERE f.case_id IN (SELECT c.case_id FROM cases c JOIN hospitals hp ON hp.hosp_id = c.case_hosp_code
                      WHERE hp.isactive_ap = 'Y'))
SELECT a.case_followup_id,
       CASE WHEN strpos(a.case_followup_id, '/') > 0 THEN split_part(a.case_followup_id, '/', 1)
            ELSE a.case_followup_id END AS parent_case,
       TRY_CAST(CASE WHEN strpos(a.case_followup_id, '/') > 0
                THEN substr(a.case_followup_id, strpos(a.case_followup_id, '/') + 1) END AS INTEGER) AS followup_no,
       l.surgery_code, owner AS followup_pending_by, CAST(d AS BIGINT) AS pending_days,
       {_WEEK_BUCKET_SQL} AS waiting_bucket
FROM aged a LEFT JOIN case_lines l ON l.case_id = a.case_id
WHERE owner IS NOT NULL
"""


# ---------------------------------------------------------------- pending claims registers

def pending_claims_backlog(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Open claims with their queue, whole days waiting, a five-step age bucket
    and whether the patient's health id is on the external card lists."""
    t = warehouse(spark, source)
    cases = t.cases.select("case_id", "case_hosp_code", "case_patient_no", "case_status", "lst_upd_dt")
    aged = _aged(cases, code_owner("case_status", R.PENDING_CLAIM_OWNERS), as_of).withColumn(
        "pending_days", _days().cast("bigint"))
    bucket = None
    slno = None
    for label, n, upper in R.LONG_BUCKETS:
        cond = F.col("pending_days").isNotNull() if upper is None else F.col("pending_days") <= upper
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
        slno = F.when(cond, F.lit(n)) if slno is None else slno.when(cond, F.lit(n))
    registry_ids = (t.card_registry.filter(F.col("uhid_value").isNotNull())
                    .select(F.col("uhid_value").alias("uhidvalue")).distinct())
    listed = (t.patients.select(F.col("patient_id").alias("case_patient_no"), "uhidvalue")
              .join(registry_ids, "uhidvalue", "left_semi").select("case_patient_no").distinct()
              .withColumn("registry_flag", F.lit(1)))
    hosp = t.hospitals.select(F.col("hosp_id").alias("case_hosp_code"), "hosp_name")
    return (aged.join(hosp, "case_hosp_code", "left").join(listed, "case_patient_no", "left")
            .select("case_id", "case_hosp_code", "hosp_name", F.col("owner").alias("claim_pending_by"),
                    "pending_days", bucket.alias("pending_bucket"), slno.cast("int").alias("slno"),
                    F.coalesce(F.col("registry_flag"), F.lit(0)).cast("int").alias("registry_flag")))


PENDING_CLAIMS_BACKLOG_SQL = f"""
WITH aged AS (
  SELECT c.*, {sql_owner_case('case_status', R.PENDING_CLAIM_OWNERS)} AS owner,
         CAST(round({sql_hours('lst_upd_dt', ts(R.DEFAULT_AS_OF))} / 24.0) AS BIGINT) AS d
  FROM cases c)
SELECT a.case_id, a.case_hosp_code, hp.hosp_name, owner AS claim_pending_by, d AS pending_days,
  CASE WHEN d < 15 THEN 'Less than 15 days' WHEN d <= 60 THEN '15days to 60 days'
       WHEN d <= 180 THEN '61 days to 180 days' WHEN d <= 365 THEN '180 days to 1 year'
       ELSE 'More than 1 year' END AS pending_bucket,
  CAST(CASE WHEN d < 15 THEN 1 WHEN d <= 60 THEN 2 WHEN d <= 180 THEN 3 WHEN d <= 365 THEN 4 ELSE 5 END AS INTEGER)
    AS slno,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM patients p JOIN card_registry r ON r.uhid_value = p.uhidvalue
                         WHERE p.patient_id = a.case_patient_no) THEN 1 ELSE 0 END AS INTEGER) AS registry_flag
FROM aged a LEFT JOIN hospitals hp ON hp.hosp_id = a.case_hosp_code
WHERE owner IS NOT NULL
"""


def pending_claims_sla(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Open claims with the user whose logged action put them in their queue,
    days waiting to one decimal and an SLA class (CEX has one more day)."""
    t = warehouse(spark, source)
    cases = t.cases.select("case_id", "case_status", "lst_upd_dt")
    aged = _aged(cases, code_owner("case_status", R.SLA_CLAIM_OWNERS), as_of).withColumn(
        "waiting_days", _days(digits=1))
    audit = t.case_audit.select("case_id", F.col("act_id").alias("case_status"), "act_by")
    users = t.staff_users.select(F.col("user_id").alias("act_by"), "user_role")
    w = F.col("waiting_days")
    sla = (F.when(F.col("owner") == "CEX",
                  F.when(w < 1, "SLA Lapsing Tomorrow").when(w < 2, "SLA Lapsing Today").otherwise("SLA Lapsed"))
           .otherwise(F.when(w < 1, "SLA Lapsing Today").otherwise("SLA Lapsed")))
    joined = aged.join(audit, ["case_id", "case_status"], "left").join(users, "act_by", "left")
    return joined.select("case_id", F.col("owner").alias("claim_pending_by"), "act_by", "user_role",
                         F.col("lst_upd_dt").alias("last_update_date"), "waiting_days", sla.alias("sla"))


PENDING_CLAIMS_SLA_SQL = f"""
WITH aged AS (
  SELECT c.case_id, c.case_status, c.lst_upd_dt, {sql_owner_case('case_status', R.SLA_CLAIM_OWNERS)} AS owner,
         round({sql_hours('lst_upd_dt', ts(R.DEFAULT_AS_OF))} / 24.0, 1) AS w
  FROM cases c)
SELECT a.case_id, a.owner AS claim_pending_by, au.act_by, u.user_role, a.lst_upd_dt AS last_update_date,
       CAST(a.w AS DOUBLE) AS waiting_days,
       CASE WHEN a.owner = 'CEX' THEN CASE WHEN w < 1 THEN 'SLA Lapsing Tomorrow' WHEN w < 2 THEN 'SLA Lapsing Today'
                                      ELSE 'SLA Lapsed' END
            ELSE CASE WHEN w < 1 THEN 'SLA Lapsing Today' ELSE 'SLA Lapsed' END END AS sla
FROM aged a
LEFT JOIN case_audit au ON au.case_id = a.case_id AND au.act_id = a.case_status
LEFT JOIN staff_users u ON u.user_id = au.act_by
WHERE a.owner IS NOT NULL
"""
