"""Approximate aggregates that stay accurate where it matters.

* distinct counts use theta sketches (mergeable, bounded memory per group),
  which are exact for small groups, where relative error would be most visible;
* quantiles use Spark's Greenwald-Khanna ``percentile_approx``;
* heavy hitters keep only items above a share of all rows, with the total
  passed as a scalar subquery so the plan needs no cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, groups: Sequence[str], item: str, name: str, log_entries: int = 14,
                    extra_aggs: Sequence = ()) -> DataFrame:
    """Estimated distinct ``item`` per group, in one pass.

    A theta sketch holds up to ``2 ** log_entries`` hashes, so smaller groups are
    exact and larger ones within about one percent."""
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(item, log_entries))
    return df.groupBy(*groups).agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias(name), *extra_aggs)


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count ``n`` and approximate quantiles of ``value``
    (rank error at most n / ``accuracy``)."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*groups, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitters(df: DataFrame, item: str, share: float, name: str = "count") -> DataFrame:
    """Items holding at least ``share`` of all rows (NULL is not an item), with
    their counts. Counting is a grouped aggregate, combined per partition
    before the shuffle, so an item holding a third of the rows costs nothing
    extra; the row total enters as a scalar subquery."""
    total = df.select(F.count(F.lit(1)).alias("n"))
    counts = df.filter(F.col(item).isNotNull()).groupBy(item).agg(F.count(F.lit(1)).alias(name))
    return counts.filter(F.col(name) >= total.scalar() * F.lit(share))
