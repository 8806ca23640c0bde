"""Per-case state over the action log as it arrives.

Three streaming jobs read the log (``sources.feeds.read_action_feed``). Each is
one of Spark's own streaming aggregations whose values only rise, so late rows
fold in and exact repeats change nothing:

* ``latest_case_action`` — the latest time of each (act_id, act_by) of a case.
  The case's latest actions are those at its greatest time.
* ``current_status_counts`` — the greatest (crt_dt, act_order, act_id) of each
  case, whose code is the case's current one.
* ``hourly_action_counts`` — distinct rows so far per case, hour and code.

State is spread by case over all state partitions and stays outside Python.
Every micro-batch stores the rows that it changed in a change table
(``changelog``), from which the results are read. With the stream's checkpoint
the stored result is right across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.screening import join_null_safe
from casewise.session import path_join
from casewise.sources.feeds import read_action_feed
from casewise.streaming import changelog

# State on local disk instead of the heap, where tens of millions of keys don't fit. Rows needn't be counted at each write.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def latest_action_times(feed: DataFrame) -> DataFrame:
    """Latest time of each action and user of a case."""
    return feed.groupBy("case_id", "act_id", "act_by").agg(F.max("crt_dt").alias("crt_dt"))


def latest_case_action(times: DataFrame) -> DataFrame:
    """The actions at each case's greatest time, ties kept."""
    latest = times.groupBy("case_id").agg(F.max("crt_dt").alias("_latest"))
    return join_null_safe(times, latest, ["case_id"]).where(F.col("crt_dt") == F.col("_latest")).drop("_latest")


def latest_codes(feed: DataFrame) -> DataFrame:
    """Each case's row with the greatest time, then order, then code."""
    return feed.groupBy("case_id").agg(F.max(F.struct("crt_dt", "act_order", "act_id")).alias("latest"))


def current_status_counts(codes: DataFrame) -> DataFrame:
    """Number of cases per current code."""
    return codes.groupBy(F.col("latest.act_id").alias("act_id")).agg(F.count(F.lit(1)).alias("cases"))


def _hour_start(ts):
    """The hour a time without zone falls in, built from its own fields so
    the session time zone never enters."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def distinct_rows_per_hour(feed: DataFrame) -> DataFrame:
    """Distinct rows per case, hour and code so far; rows are told apart by 256 bits of their JSON form."""
    row = F.sha2(F.to_json(F.struct(*feed.columns)), 256).alias("_row")
    return (feed.select("case_id", "act_id", _hour_start(F.col("crt_dt")).alias("hour_start"), row).dropDuplicates(["_row"])
            .groupBy("hour_start", "act_id", "case_id").agg(F.count(F.lit(1)).alias("n_actions")))


def hourly_action_counts(rows: DataFrame) -> DataFrame:
    """Distinct rows and cases per hour and code."""
    return rows.groupBy("hour_start", "act_id").agg(F.sum("n_actions").alias("n_actions"), F.count(F.lit(1)).alias("n_cases"))


class Job(NamedTuple):
    build: Callable[[DataFrame], DataFrame]  # the streaming aggregation
    keys: list[str]
    schema: str
    result: Callable[[DataFrame], DataFrame]  # the report, from one row per key


JOBS = {
    "latest_case_action": Job(latest_action_times, ["case_id", "act_id", "act_by"],
                              "case_id string, act_id string, act_by string, crt_dt timestamp_ntz", latest_case_action),
    "current_status_counts": Job(latest_codes, ["case_id"],
                                 "case_id string, latest struct<crt_dt: timestamp_ntz, act_order: int, act_id: string>",
                                 current_status_counts),
    "hourly_action_counts": Job(distinct_rows_per_hour, ["hour_start", "act_id", "case_id"],
                                "hour_start timestamp_ntz, act_id string, case_id string, n_actions bigint",
                                hourly_action_counts),
}


def run_case_state_job(spark: SparkSession, job: str, feed_folder: str, output: str,
                       files_per_trigger: int | None = None, available_now: bool = True,
                       state_partitions: int | None = None, bytes_per_trigger: int | None = None):
    """Start (or resume) one job over the files under ``feed_folder``.

    ``output`` holds the stored change table (``output/table``) and the
    stream checkpoint (``output/checkpoint``); starting again with the same
    ``output`` resumes where the last run stopped. With ``available_now`` the
    call processes every file present and returns when done; otherwise it
    returns the running query. ``files_per_trigger`` or ``bytes_per_trigger``
    bounds a micro-batch. ``state_partitions`` sets how many partitions
    the per-case state is spread over when the checkpoint is new (Spark keeps
    that number for the life of the checkpoint); by default the session's
    shuffle partitions.
    """
    build, keys, schema, _ = JOBS[job]
    table, checkpoint = path_join(output, "table"), path_join(output, "checkpoint")
    settings = dict(STATE_STORE)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    feed = read_action_feed(spark, feed_folder, files_per_trigger, bytes_per_trigger).where(F.col("crt_dt").isNotNull())
    writer = (build(feed).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(changelog.batch_writer(table, schema, keys)))
    try:  # the query keeps the settings that it starts with
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    if available_now:
        query.awaitTermination()
    return query


def read_case_state_result(spark: SparkSession, job: str, output: str) -> DataFrame:
    """The job's current result from its stored change table."""
    _, keys, schema, result = JOBS[job]
    return result(changelog.current_rows(changelog.read_changes(spark, path_join(output, "table"), schema), keys))
