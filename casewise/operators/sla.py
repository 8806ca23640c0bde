"""SLA classes from owner-specific limits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise.functions.text import col


def sla_class(owner, age, limits: Mapping[str, float], default_limit: float, within: str, beyond: str,
              unknown=None) -> Column:
    """``within`` when ``age`` is at most the owner's limit (``limits``, else
    ``default_limit``), ``beyond`` when over it, ``unknown`` when the age is NULL."""
    o, a = col(owner), col(age)
    limit = F.lit(default_limit)
    for name, value in limits.items():
        limit = F.when(o == name, F.lit(value)).otherwise(limit)
    return F.when(a <= limit, F.lit(within)).when(a > limit, F.lit(beyond)).otherwise(F.lit(unknown))
