"""Status-group operators over the action log.

A case "reached" a status group when any of its logged actions carries a code
of that group (e.g. CD17: approved or any later state). The log is the largest
table, so these operators reduce it to distinct case ids first: a semi-join
with the (small) group's code list, then a partial-aggregated distinct.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_codes(status_groups: DataFrame, group_id: str) -> DataFrame:
    """Distinct status codes of one group, as column ``act_id``."""
    return (status_groups.filter(F.col("group_id") == group_id)
            .select(F.col("status_id").alias("act_id")).distinct())


def cases_reaching(case_audit: DataFrame, status_groups: DataFrame, group_id: str) -> DataFrame:
    """Distinct ``case_id`` of cases with any logged action in ``group_id``."""
    codes = group_codes(status_groups, group_id)
    return case_audit.select("case_id", "act_id").join(codes, "act_id", "left_semi").select("case_id").distinct()


def reached_group(t, group_id: str) -> DataFrame:
    """Distinct case ids that reached ``group_id``, from warehouse ``t``.

    Many reports need the same set (e.g. approved cases). A refresh computes
    it once, stores it and passes it in as the derived table
    ``reached_<group_id>``; otherwise it is computed from the log here.
    """
    return t.derived(f"reached_{group_id}", lambda: cases_reaching(t.case_audit, t.status_groups, group_id))


def acted(t, act_ids: Iterable[str]) -> DataFrame:
    """Distinct case ids with a logged action among ``act_ids``, from
    warehouse ``t``; a refresh hands the set in as the derived table
    ``acted_<codes>`` so the log is scanned once for all reports."""
    codes = sorted(act_ids)
    return t.derived("acted_" + "_".join(codes), lambda: cases_with_actions(t.case_audit, codes))


def cases_with_actions(case_audit: DataFrame, act_ids: Iterable[str]) -> DataFrame:
    """Distinct ``case_id`` of cases with a logged action among ``act_ids``."""
    return case_audit.filter(F.col("act_id").isin(list(act_ids))).select("case_id").distinct()


def keep_cases(df: DataFrame, case_ids: DataFrame, key: str = "case_id") -> DataFrame:
    """Rows whose case is among ``case_ids`` (a semi-join; never multiplies rows)."""
    ids = case_ids.select(F.col("case_id").alias(key))
    return df.join(ids, key, "left_semi")


def flag_cases(df: DataFrame, case_ids: DataFrame, name: str, key: str = "case_id") -> DataFrame:
    """Add ``name`` = 1 when the row's case is among ``case_ids``, else 0."""
    ids = case_ids.select(F.col("case_id").alias(key)).distinct().withColumn(name, F.lit(1))
    return df.join(ids, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))
