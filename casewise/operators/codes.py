"""Code tables: replace code columns by their labels.

A code table maps a code id to its name and is small and fixed, so each
lookup is a left join that Spark broadcasts (size-checked) and reuses for
every role the table plays.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode(df: DataFrame, codes: DataFrame, columns: Mapping[str, str], code_col: str = "cmb_dtl_id",
           name_col: str = "cmb_dtl_name") -> DataFrame:
    """Add, for each ``code column -> output name`` of ``columns``, the name
    of that code (NULL when unknown). Rows are never multiplied: the code
    table is reduced to one name per code first."""
    names = codes.groupBy(code_col).agg(F.min(name_col).alias("_name"))
    out = df
    for source, target in columns.items():
        role = names.select(F.col(code_col).alias(f"_code_{target}"), F.col("_name").alias(target))
        out = out.join(role, out[source] == role[f"_code_{target}"], "left").drop(f"_code_{target}")
    return out
