"""Stacking unlike rosters and logs under one schema.

Staff lists of different kinds (coordinator postings, doctors on duty,
specialists, paramedics, the specialities a hospital offers) carry different
columns. ``conform_union`` selects each source into one declared schema —
absent columns become typed NULLs — tags it with its roster name and stacks
them with ``unionByName``; no source is joined to another, so stacking adds
no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, tag_col: str, tag: str) -> DataFrame:
    """``df`` in ``schema``'s columns and types, with ``tag_col`` = ``tag``."""
    cols = []
    for field in schema.fields:
        if field.name == tag_col:
            cols.append(F.lit(tag).cast(field.dataType).alias(field.name))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_union(sources: Mapping[str, DataFrame], schema: T.StructType, tag_col: str = "roster") -> DataFrame:
    """All ``sources`` (tag -> DataFrame) conformed to ``schema`` and stacked."""
    parts = [conform(df, schema, tag_col, tag) for tag, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
