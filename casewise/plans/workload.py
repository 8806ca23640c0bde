"""Daily workload of reviewers, kept current from newly loaded log rows.

The action log only grows, and a row that arrives late belongs to the day on
which the action happened. Each run takes the rows loaded since the run before,
reduces them to one row per user, day and case, and keeps these beside the
stored counts. Only days that got new rows are counted again, from the kept rows
of their month; the log itself is never read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.calendar import as_timestamp
from casewise.plans.movement import distinct_actions
from casewise.session import scratch_path
from casewise.sources import warehouse
from casewise.sources.versions import VersionedStore

KEPT = "act_by string, action_day date, case_id string, actions bigint, last_action timestamp_ntz"
COUNTED = "act_by string, action_day date, actions bigint, cases bigint, last_action timestamp_ntz"
MOST_PARTS = 30  # folders of kept rows that a month may have before they are merged
_MONTH = "_month"


def _per_case(rows: DataFrame) -> DataFrame:
    return rows.groupBy("act_by", "action_day", "case_id").agg(
        F.sum("actions").alias("actions"), F.max("last_action").alias("last_action"))


def _by_month(rows: DataFrame) -> DataFrame:
    """Rows with their month of action, dealt out so that a month has few files and no user's day is split."""
    month = F.date_format("action_day", "yyyy-MM")
    return rows.withColumn(_MONTH, month).repartition(_MONTH, F.pmod(F.xxhash64("act_by", "action_day"), F.lit(8)))


def add_new_actions(store: VersionedStore, log: DataFrame, until: str | None = None) -> DataFrame:
    """Bring the stored workload up to date with the log rows loaded since the last run, and return it.

    ``until`` leaves later loads to the next run. The version that makes the new
    counts current also holds how far the log has been read: a run that fails or
    is repeated changes nothing, and neither does a load that is delivered again.
    """
    now = store.current() or {"loaded_to": None, "kept": {}, "counted": {}, "folders": []}
    new = log.where(F.col("load_dt") > as_timestamp(now["loaded_to"])) if now["loaded_to"] else log
    new = new.where(F.col("load_dt") <= as_timestamp(until)) if until else new
    latest = new.agg(F.max("load_dt").cast("string")).first()[0]
    if latest is None:
        return store.read_folders([*now["counted"].values()], COUNTED)
    new = new.where(F.col("load_dt") <= as_timestamp(latest))  # what arrives while this run reads is for the next one
    actions = distinct_actions(new, ["act_by", "crt_dt", "case_id"]).where(F.col("act_by").isNotNull()).groupBy(
        "act_by", F.to_date("crt_dt").alias("action_day"), "case_id").agg(
        F.count(F.lit(1)).alias("actions"), F.max("crt_dt").alias("last_action"))
    added = store.write_parts(_by_month(actions), _MONTH)
    kept = {m: [*now["kept"].get(m, []), *([added[m]] if m in added else [])] for m in {*now["kept"], *added}}

    touched = store.read_folders([*added.values()], KEPT).select("action_day").distinct()
    cases = store.read_folders([f for m in added for f in kept[m]], KEPT)
    changed = _per_case(cases.join(F.broadcast(touched), "action_day", "left_semi")).groupBy("act_by", "action_day").agg(  # calendar days
        F.sum("actions").alias("actions"), F.count(F.lit(1)).alias("cases"), F.max("last_action").alias("last_action"))
    before = store.read_folders([now["counted"][m] for m in added if m in now["counted"]], COUNTED)
    rest = before.join(F.broadcast(touched), "action_day", "left_anti")
    counted = now["counted"] | store.write_parts(_by_month(rest.unionByName(changed)), _MONTH)

    many = [m for m in added if len(kept[m]) > MOST_PARTS]
    if many:
        merged = store.write_parts(_by_month(_per_case(store.read_folders([f for m in many for f in kept[m]], KEPT))), _MONTH)
        kept |= {m: [merged[m]] for m in many}
    store.commit(loaded_to=latest, kept=kept, counted=counted,
                 folders=[*counted.values(), *(f for parts in kept.values() for f in parts)])
    return store.read_folders([*counted.values()], COUNTED)


def reviewer_daily_workload(spark: SparkSession, source, target: str | None = None, until: str | None = None) -> DataFrame:
    """Actions, distinct cases and last action per user and day, from the store at ``target`` after this run.

    Log rows that are equal in all columns count once; rows without user are
    left out. ``target`` defaults to a new folder under the session's checkpoint root.
    """
    store = VersionedStore(spark, target or scratch_path(spark, "workload"))
    found = add_new_actions(store, warehouse(spark, source).case_audit, until)
    return found.select("act_by", "action_day", "actions", "cases", "last_action")


REVIEWER_DAILY_WORKLOAD_SQL = """
SELECT act_by, CAST(crt_dt AS DATE) AS action_day, count(*) AS actions, count(DISTINCT case_id) AS cases,
       max(crt_dt) AS last_action
FROM (SELECT DISTINCT * FROM case_audit) WHERE act_by IS NOT NULL GROUP BY ALL
"""
