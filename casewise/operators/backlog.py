"""Backlog ageing and the bucket-by-queue matrix.

``age_backlog`` derives the queue that holds each open item and how long it
has waited; ``backlog_matrix`` turns aged items into one row per waiting
bucket with a count column per queue. The matrix aggregates first (partial
aggregation before the shuffle, so a busy queue or hospital costs nothing
extra) and only then joins the tiny aggregate to the constant bucket spine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.calendar import as_timestamp, hours_between


def waiting_hours(since: str, as_of) -> Column:
    """Whole hours from ``since`` to ``as_of``, both cut to the hour."""
    return hours_between(F.col(since), as_timestamp(as_of))


def hour_bucket(hours: Column, labels: Sequence[str]) -> Column:
    """Under 12; 12 to 24 inclusive; over 24."""
    return F.when(hours < 12, F.lit(labels[0])).when(hours <= 24, F.lit(labels[1])).when(
        hours.isNotNull(), F.lit(labels[2]))


def week_bucket(days: Column, labels: Sequence[str]) -> Column:
    """At most 7 days; more than 7."""
    return F.when(days <= 7, F.lit(labels[0])).when(days.isNotNull(), F.lit(labels[1]))


def backlog_matrix(spark: SparkSession, aged: DataFrame, bucket: str, buckets: Sequence[str], owner: str,
                   owner_columns: Mapping[str, str], totals: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per bucket (all of ``buckets``, in order) with a count per queue.

    ``owner_columns`` maps an output column to the owner label it counts;
    ``totals`` maps an output column to the count columns it adds up. Empty
    buckets and queues give zeros.
    """
    counts = [F.count_if(F.col(owner) == F.lit(label)).alias(out) for out, label in owner_columns.items()]
    agg = aged.filter(F.col(owner).isNotNull()).groupBy(bucket).agg(*counts)
    spine = spark.createDataFrame([(b, i) for i, b in enumerate(buckets)], f"{bucket} string, _ord int")
    out = spine.join(agg, bucket, "left")
    cols = [F.col(bucket)]
    filled = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in owner_columns}
    for name in owner_columns:
        cols.append(filled[name].alias(name))
    for name, parts in (totals or {}).items():
        total = None
        for p in parts:
            total = filled[p] if total is None else total + filled[p]
        cols.append(total.cast("bigint").alias(name))
    # One row per bucket: sort in a single partition (no range-sampling job).
    return out.coalesce(1).sortWithinPartitions("_ord").select(*cols)


def order_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*names)
