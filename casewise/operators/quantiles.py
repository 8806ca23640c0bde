"""Exact quantiles of grouped values without sorting any group.

Each group's quantile is narrowed down from the highest bits of the value to
the lowest: every step counts the rows per range of values within the range
found before. The tasks add up their own rows first, so only counts are
shuffled, at most 2**16 ranges of a group, however many rows the group has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.operators.screening import join_null_safe
from casewise.session import stored

STEPS = (45, 30, 15, 0)  # low bits still open after each step
SMALL = 1_000_000  # groups that are sent to all tasks; more are joined by a shuffle


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """One row per group of ``keys``, with a column for each of ``percents``: the smallest
    value that at least so many percent of the group's rows don't exceed.

    ``value`` is a whole number below 2**60 in size; its NULLs are left out, and
    groups without other values give no row. NULL keys form groups. Every step
    reads ``df`` again, so hand in a stored table.
    """
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    ranks = F.array(*(F.struct(F.lit(name).alias("_name"), F.ceil(F.expr(f"_all * {p} / 100bd")).cast("long").alias("_rank"))
                      for name, p in percents.items()))
    wanted = (values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_all")).select(*keys, F.inline(ranks))
              .withColumn("_range", F.lit(0).cast("long")))
    before = 63
    for step in STEPS:
        wanted = stored(wanted, "quantile-ranges")
        rows = values.withColumn("_range", F.shiftright("_value", before) if step != STEPS[0] else F.lit(0).cast("long"))
        rows = join_null_safe(rows, F.broadcast(wanted) if wanted.count() <= SMALL else wanted, [*keys, "_range"])
        ranges = (rows.groupBy(*keys, "_name", "_rank", F.shiftright("_value", step).alias("_range"))
                  .agg(F.count(F.lit(1)).alias("_rows")))
        upto = F.sum("_rows").over(Window.partitionBy(*keys, "_name").orderBy("_range"))
        wanted = (ranges.withColumn("_upto", upto).where("_upto >= _rank AND _upto - _rows < _rank")
                  .select(*keys, "_name", (F.col("_rank") - F.col("_upto") + F.col("_rows")).alias("_rank"), "_range"))
        before = step
    return wanted.groupBy(*keys).agg(*(F.max(F.when(F.col("_name") == n, F.col("_range"))).alias(n) for n in percents))
