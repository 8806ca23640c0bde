"""Latest-record selection: newest version of a dimension row, latest action.

The rank form keeps ties (every row at the newest time); the row-number form
keeps exactly one row and needs a total order. Spark plans a rank-then-filter
as a ``WindowGroupLimit``, which trims each partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep_ties: bool = True,
                   drop_nulls_in: str | None = None) -> DataFrame:
    """Rows that come first in ``order`` within each ``keys`` group.

    ``order`` lists sort expressions (e.g. ``F.col('crt_dt').desc()``).
    ``keep_ties`` keeps every row tied at the top (rank); otherwise one row
    (row number). ``drop_nulls_in`` names a column whose NULLs never win.
    """
    if drop_nulls_in:
        df = df.filter(F.col(drop_nulls_in).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if keep_ties else F.row_number()
    return df.withColumn("_pos", fn.over(w)).filter(F.col("_pos") == 1).drop("_pos")


def current_version(procedures: DataFrame, key: str = "surgery_id", version: str = "cr_dt",
                    tiebreak: str | None = None) -> DataFrame:
    """The newest version of each catalogue entry.

    With ``tiebreak`` one row per key (greatest ``version``, then greatest
    ``tiebreak``); without it every version sharing the newest time is kept.
    """
    if tiebreak:
        return latest_per_key(procedures, [key], [F.col(version).desc(), F.col(tiebreak).desc()], keep_ties=False)
    return latest_per_key(procedures, [key], [F.col(version).desc()], keep_ties=True)


def latest_action_per_case(case_audit: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Latest logged action of each case (greatest crt_dt, then act_order, then
    act_id); NULL times are ignored. With ``keep_ties`` all rows at the
    greatest crt_dt are kept instead."""
    if keep_ties:
        return latest_per_key(case_audit, ["case_id"], [F.col("crt_dt").desc()], True, drop_nulls_in="crt_dt")
    top = (case_audit.filter(F.col("crt_dt").isNotNull())
           .groupBy("case_id")
           .agg(F.max(F.struct("crt_dt", "act_order", "act_id")).alias("_top")))
    return top.select("case_id", "_top.crt_dt", "_top.act_order", "_top.act_id")
