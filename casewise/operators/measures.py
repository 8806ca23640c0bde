"""Measures over case grain: turnaround, amounts counted once or split over
lines, approved amounts, period flows and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.calendar import hours_between, month_start
from casewise.functions.text import col


def turnaround(df: DataFrame, start, end, hours: str = "hours", days: str | None = "days") -> DataFrame:
    """Add signed whole hours from ``start`` to ``end`` (both cut to the hour)
    and, unless ``days`` is None, those hours / 24.0."""
    out = df.withColumn(hours, hours_between(col(start), col(end)).cast("bigint"))
    if days:
        out = out.withColumn(days, F.col(hours).cast("double") / F.lit(24.0))
    return out


def approved_amount(total="tot_pckg_amt", senior="case_ceo_aprv_amt", standard="case_trust_aprv_amt",
                    limit: float = 450000) -> Column:
    """The senior approver's amount above ``limit``, the standard one at or
    below it, NULL when the total is unknown."""
    t = col(total)
    return F.when(t > limit, col(senior)).when(t <= limit, col(standard))


def count_once(df: DataFrame, key: Sequence[str], order: Sequence[Column], measures: Sequence[str],
               fill=0) -> DataFrame:
    """After a one-to-many join, keep each measure on the first row of its
    ``key`` (by ``order``) and put ``fill`` on the others, so sums over the
    expanded rows stay right."""
    w = Window.partitionBy(*key).orderBy(*order)
    out = df.withColumn("_n", F.row_number().over(w))
    types = {f.name: f.dataType for f in df.schema.fields}
    return out.withColumns({m: F.when(F.col("_n") == 1, F.col(m)).otherwise(F.lit(fill).cast(types[m]))
                            for m in measures}).drop("_n")


def allocate_evenly(parents: DataFrame, lines: DataFrame, key: str, amount: str, out: str,
                    scale: int = 2) -> DataFrame:
    """Parent rows times their lines with ``amount`` split evenly over the
    lines (repeats counted); the whole amount when there are no lines.

    The line count comes from a grouped count joined back, not a window, so a
    parent with very many lines never lands in one task whole.
    """
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    expanded = parents.join(lines, key, "left").join(counts, key, "left")
    dtype = expanded.schema[amount].dataType
    share = F.when(F.col("_lines").isNull(), F.col(amount)).otherwise(
        F.round(F.col(amount) / F.col("_lines"), scale))
    return expanded.withColumn(out, share.cast(dtype)).drop("_lines")


def period_flows(pairs: DataFrame, dims: Sequence[str], flows: Sequence[tuple[str, str, str, str, str]],
                 month: str = "month") -> DataFrame:
    """Monthly counts and sums of several flows aligned on (dims, month).

    ``flows`` holds (date column, count name, amount column, sum name,
    decimal type of the sum). Each flow is aggregated on its own date (partial
    aggregation first), then the flows are full-outer-joined on the grouping
    keys with null-safe key matching and zero-filled.
    """
    sides = []
    for date_col, n_name, amt_col, sum_name, sum_type in flows:
        side = (pairs.filter(F.col(date_col).isNotNull())
                .withColumn(month, month_start(date_col))
                .groupBy(*dims, month)
                .agg(F.count(F.lit(1)).alias(n_name),
                     F.coalesce(F.sum(amt_col), F.lit(0)).cast(sum_type).alias(sum_name)))
        sides.append((side, n_name, sum_name, sum_type))
    keys = [*dims, month]
    out, n0, s0, t0 = sides[0]
    fills = [(n0, "bigint"), (s0, t0)]
    for side, n_name, sum_name, sum_type in sides[1:]:
        renamed = side.select(*[F.col(k).alias(f"_r_{k}") for k in keys], n_name, sum_name)
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
            cond = c if cond is None else cond & c
        out = out.join(renamed, cond, "full")
        out = out.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                         *[c for c, _ in fills], n_name, sum_name)
        fills += [(n_name, "bigint"), (sum_name, sum_type)]
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in fills])


def rank_within(df: DataFrame, scope: Sequence[str], metric: str, tiebreak: str, name: str) -> DataFrame:
    """Number rows 1, 2, ... within ``scope`` by ``metric`` descending (NULL
    last), ties by ``tiebreak`` ascending. Applied after aggregation, so each
    scope holds one row per item, not one per event."""
    w = Window.partitionBy(*scope).orderBy(F.col(metric).desc_nulls_last(), F.col(tiebreak).asc_nulls_first())
    return df.withColumn(name, F.row_number().over(w))
