"""Upkeep of the action log and the case snapshot.

* ``dedupe_case_audit`` writes the log with exact repeated rows removed and
  the number of copies of each row. Grouping on every column is one shuffle
  with partial aggregation; repeats are few copies each, so no group is hot.
* ``upsert_case_status`` merges each case's latest logged action into the
  case snapshot. The latest action is a grouped max of a
  (crt_dt, act_order, act_id) struct, which combines per partition before the
  shuffle; the merge is one join on the unique case key. Re-running the merge
  on its own output with the same log changes nothing, because an applied
  action is never strictly newer than the time it set.

Both write their result as a table under the session's checkpoint folder (or
a folder the caller names) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.latest import latest_action_per_case
from casewise.session import path_exists, replace_table, scratch_path
from casewise.sources import warehouse

AUDIT_COLUMNS = ["case_id", "case_fk", "act_id", "act_by", "act_order", "crt_dt", "apprv_amt", "surgery_id",
                 "remarks", "load_dt"]


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row of ``df`` (NULL equals NULL) with how many
    times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def dedupe_case_audit(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the action log without exact repeats, with each row's copy count."""
    t = warehouse(spark, source)
    out = count_copies(t.case_audit.select(*AUDIT_COLUMNS))
    path = target or scratch_path(spark, "case_audit_dedup")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*AUDIT_COLUMNS, "copies")


DEDUPE_CASE_AUDIT_SQL = f"""
SELECT {', '.join(AUDIT_COLUMNS)}, count(*) AS copies FROM case_audit GROUP BY ALL
"""


def merge_latest_status(snapshot: DataFrame, case_audit: DataFrame) -> DataFrame:
    """The snapshot (case_id, case_status, lst_upd_dt) with each case's latest
    logged action applied where it is strictly newer than lst_upd_dt.

    Log rows of cases missing from the snapshot add nothing (left join from
    the snapshot)."""
    latest = latest_action_per_case(case_audit.select("case_id", "act_id", "act_order", "crt_dt")).select(
        "case_id", F.col("act_id").alias("_act"), F.col("crt_dt").alias("_at"))
    newer = F.col("_at") > F.col("lst_upd_dt")
    return (snapshot.join(latest, "case_id", "left")
            .select("case_id",
                    F.when(newer, F.col("_act")).otherwise(F.col("case_status")).alias("case_status"),
                    F.when(newer, F.col("_at")).otherwise(F.col("lst_upd_dt")).alias("lst_upd_dt")))


def upsert_case_status(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Merge the latest logged action of each case into the case snapshot and
    store the merged snapshot.

    A snapshot already stored at ``target`` is the base where it is newer than
    the case table, so earlier merges stay when the log holds only new actions."""
    t = warehouse(spark, source)
    snapshot = t.cases.select("case_id", "case_status", "lst_upd_dt")
    path = target or scratch_path(spark, "case_status")
    if path_exists(spark, path):
        before = spark.read.parquet(path).select("case_id", F.struct("case_status", "lst_upd_dt").alias("_before"))
        newer = F.col("_before.lst_upd_dt") > F.col("lst_upd_dt")
        snapshot = snapshot.join(before, "case_id", "left").select("case_id", *(
            F.when(newer, F.col(f"_before.{c}")).otherwise(F.col(c)).alias(c) for c in ("case_status", "lst_upd_dt")))
    replace_table(merge_latest_status(snapshot, t.case_audit), path)
    return spark.read.parquet(path)


UPSERT_CASE_STATUS_SQL = """
WITH latest AS (
  SELECT case_id, act_id, crt_dt FROM (
    SELECT case_id, act_id, crt_dt,
           row_number() OVER (PARTITION BY case_id ORDER BY crt_dt DESC, act_order DESC NULLS LAST,
                                                            act_id DESC NULLS LAST) AS r
    FROM case_audit WHERE crt_dt IS NOT NULL) WHERE r = 1)
SELECT c.case_id,
       CASE WHEN l.crt_dt > c.lst_upd_dt THEN l.act_id ELSE c.case_status END AS case_status,
       CASE WHEN l.crt_dt > c.lst_upd_dt THEN l.crt_dt ELSE c.lst_upd_dt END AS lst_upd_dt
FROM cases c LEFT JOIN latest l ON l.case_id = c.case_id
"""
