"""How cases move: the claim backlog of every past day, and which action follows which.

Both reports read the whole action log. The backlog history never holds a case
for each day that it waits: a case adds to the day on which it enters a queue and
to the day on which it leaves it, and the sums run over the calendar.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions import code_owner
from casewise.functions.calendar import microseconds_between
from casewise.operators.quantiles import exact_quantiles
from casewise.operators.screening import neighbour_in_sequence
from casewise.plans import rules as R
from casewise.plans._sql import sql_owner_case
from casewise.plans.actionlog import AUDIT_COLUMNS
from casewise.session import stored
from casewise.sources import warehouse

LAST_STEP = "END"


def claims_backlog_history(spark: SparkSession, source, owners: Mapping[str, Iterable[str]] = R.SLA_CLAIM_OWNERS) -> DataFrame:
    """Cases waiting in each claim queue at the end of every day of the log, and how many came in and went out.

    A case stands where its latest action so far put it. Moves within a day
    don't show, and days without any action are listed too.
    """
    log = warehouse(spark, source).case_audit.where(F.col("crt_dt").isNotNull())
    day = F.to_date("crt_dt").alias("day")
    ends = (log.groupBy("case_id", day).agg(F.max(F.struct("crt_dt", "act_order", "act_id")).alias("_last"))
            .select("case_id", "day", F.col("_last.act_id").alias("_act")))
    queue = code_owner("_act", owners)
    # One row per case and day with actions, so a window never exceeds the calendar.
    before = F.lag("queue").over(Window.partitionBy("case_id").orderBy("day"))
    moves = ends.withColumn("queue", queue).withColumn("_before", before).where(~F.col("queue").eqNullSafe(F.col("_before")))
    events = moves.select("day", F.explode(F.create_map(F.lit("in"), "queue", F.lit("out"), "_before")).alias("move", "queue"))
    changes = events.where(F.col("queue").isNotNull()).groupBy("day", "queue").agg(
        F.count_if(F.col("move") == "in").alias("came_in"), F.count_if(F.col("move") == "out").alias("went_out"))
    days = log.agg(F.to_date(F.min("crt_dt")).alias("_first"), F.to_date(F.max("crt_dt")).alias("_last")).where(
        F.col("_first").isNotNull())
    grid = (days.select(F.explode(F.sequence("_first", "_last")).alias("day"))
            .withColumn("queue", F.explode(F.array(*map(F.lit, owners)))))
    upto = Window.partitionBy("queue").orderBy("day")  # one row a day
    return (grid.join(changes, ["day", "queue"], "left").fillna(0, ["came_in", "went_out"])
            .withColumn("waiting", F.sum(F.col("came_in") - F.col("went_out")).over(upto))
            .select("day", "queue", "waiting", "came_in", "went_out"))


CLAIMS_BACKLOG_HISTORY_SQL = f"""
WITH last_of_day AS (
  SELECT case_id, CAST(crt_dt AS DATE) AS day, {sql_owner_case('act_id', R.SLA_CLAIM_OWNERS)} AS queue FROM case_audit
  QUALIFY row_number() OVER (PARTITION BY case_id, CAST(crt_dt AS DATE)
                             ORDER BY crt_dt DESC, act_order DESC, act_id DESC) = 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM last_of_day),
every_day AS (
  SELECT c.case_id, d.day, l.queue FROM (SELECT DISTINCT case_id FROM case_audit) c CROSS JOIN days d
  ASOF LEFT JOIN last_of_day l ON l.case_id = c.case_id AND d.day >= l.day),
moved AS (SELECT *, lag(queue) OVER (PARTITION BY case_id ORDER BY day) AS before FROM every_day),
queues AS (SELECT unnest({list(R.SLA_CLAIM_OWNERS)}) AS queue)
SELECT d.day, q.queue, count(*) FILTER (WHERE m.queue = q.queue) AS waiting,
       count(*) FILTER (WHERE m.queue = q.queue AND m.before IS DISTINCT FROM q.queue) AS came_in,
       count(*) FILTER (WHERE m.before = q.queue AND m.queue IS DISTINCT FROM q.queue) AS went_out
FROM days d CROSS JOIN queues q JOIN moved m ON m.day = d.day GROUP BY ALL
"""


def distinct_actions(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the action log without rows that repeat another in all columns.

    The other columns are compared by a hash of their values, so they don't travel through the shuffle.
    """
    rest = [c for c in AUDIT_COLUMNS if c not in columns]
    same = F.xxhash64(*rest, *(F.col(c).isNull() for c in rest))  # a NULL alone leaves a hash as it is
    return log.select(*columns, same.alias("_rest")).distinct().drop("_rest")


def case_action_transitions(spark: SparkSession, source) -> DataFrame:
    """Per pair of actions that follow each other: steps, cases, share of all steps from the first, and hours taken.

    The last action of a case is followed by ``END``, without a time. Hours are
    times that occur: the smallest that half (nine tenths) of the steps don't exceed.
    """
    log = distinct_actions(warehouse(spark, source).case_audit, ["case_id", "act_id", "act_order", "crt_dt"])
    paired = neighbour_in_sequence(log, "case_id", ["crt_dt", "act_order", "act_id"], ["crt_dt", "act_id"],
                                   F.to_date("crt_dt"), "next", "next_")
    steps = stored(paired.select("case_id", F.col("act_id").alias("from_act"),
                                 F.coalesce("next_act_id", F.lit(LAST_STEP)).alias("to_act"),
                                 microseconds_between("crt_dt", "next_crt_dt").alias("_time")), "case-steps")
    pair = ["from_act", "to_act"]
    counts = (steps.groupBy(*pair, "case_id").agg(F.count(F.lit(1)).alias("_steps"))
              .groupBy(*pair).agg(F.sum("_steps").alias("transitions"), F.count(F.lit(1)).alias("cases")))
    times = exact_quantiles(steps, pair, "_time", {"median": 50, "p90": 90})
    hours = [(F.col(c) / F.lit(3_600_000_000)).alias(f"{c}_hours") for c in ("median", "p90")]
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_act"))  # one row a pair of codes
    return counts.join(times, pair, "left").select(*pair, "transitions", "cases", share.alias("share"), *hours)


CASE_ACTION_TRANSITIONS_SQL = f"""
WITH steps AS (
  SELECT case_id, act_id AS from_act, coalesce(lead(act_id) OVER w, '{LAST_STEP}') AS to_act,
         epoch_us(lead(crt_dt) OVER w) - epoch_us(crt_dt) AS took
  FROM (SELECT DISTINCT * FROM case_audit) WINDOW w AS (PARTITION BY case_id ORDER BY crt_dt, act_order, act_id)),
placed AS (SELECT *, row_number() OVER (PARTITION BY from_act, to_act ORDER BY took) AS place,
                  count(*) OVER (PARTITION BY from_act, to_act) AS n FROM steps)
SELECT from_act, to_act, count(*) AS transitions, count(DISTINCT case_id) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY from_act) AS share,
       min(took) FILTER (WHERE 100 * place >= 50 * n) / 3.6e9::DOUBLE AS median_hours,
       min(took) FILTER (WHERE 100 * place >= 90 * n) / 3.6e9::DOUBLE AS p90_hours
FROM placed GROUP BY from_act, to_act
"""
