"""Operators over the action log: milestone times per case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def milestones(case_audit: DataFrame, actions: list[tuple[str, str]], key: str = "case_id") -> DataFrame:
    """One row per case with the latest time of each chosen action as a column.

    A single grouped aggregate of conditional maxima: one shuffle of the
    (partially aggregated) log, whatever the number of actions.
    """
    aggs = [F.max(F.when(F.col("act_id") == code, F.col("crt_dt"))).alias(name) for name, code in actions]
    return case_audit.groupBy(key).agg(*aggs, F.count(F.lit(1)).alias("n_actions"))
