"""Rule-driven expressions: ordered CASE rules, code maps and labelled bands.

Business rules are passed in as data (lists of codes, band edges) and turned
into ``when`` chains, so one report family can run with another rule set.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise.functions.text import col


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def code_owner(code, owners: Mapping[str, Iterable[str]], extra: Sequence[tuple[Column, str]] = ()) -> Column:
    """Map a status code to the queue that owns it.

    ``owners`` maps an owner label to its codes, tried in order (the first
    match wins); ``extra`` adds (condition, label) rules tried after them.
    Codes are compared as exact text. Returns NULL when nothing matches.
    A column given by name with no extra rules becomes one SQL CASE
    expression (cheap to build however long the code lists are).
    """
    if isinstance(code, str) and not extra and owners:
        name = "`" + code.replace("`", "``") + "`"
        whens = " ".join(f"WHEN {name} IN ({', '.join(_sql_text(c) for c in codes)}) THEN {_sql_text(label)}"
                         for label, codes in owners.items())
        return F.expr(f"CASE {whens} END")
    c = col(code)
    expr = None
    for label, codes in owners.items():
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    for cond, label in extra:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching (condition, value) wins; ``default`` otherwise."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default)) if default is not None else expr


def band_by_upper(x, bands: Sequence[tuple[float | None, str]]) -> Column:
    """Label a value by inclusive upper bounds; a None bound catches the rest.

    ``bands`` is [(upper, label), ...] in rising order. NULL input gives NULL.
    """
    v = col(x)
    expr = None
    for upper, label in bands:
        cond = v.isNotNull() if upper is None else (v <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def score_answer(x, yes: Iterable[str] = ("YES", "Y"), no: Iterable[str] = ("NO", "N")) -> Column:
    """A survey answer as 1 / 0; anything else NULL."""
    v = col(x)
    return F.when(v.isin(list(yes)), F.lit(1)).when(v.isin(list(no)), F.lit(0))


def age_band(age, top: int) -> Column:
    """'0-5', '6-10', ... five-year bands up to ``top``, then 'Above <top>'; NULL stays NULL."""
    bands: list[tuple[float | None, str]] = [(5, "0-5")]
    lo = 6
    while lo + 4 <= top:
        bands.append((lo + 4, f"{lo}-{lo + 4}"))
        lo += 5
    bands.append((None, f"Above {top}"))
    return band_by_upper(age, bands)


# Approved-amount bands: below 50,000; 50,000-wide steps to 500,000 (50,000
# itself joins the first step, every other edge the lower band); then to
# 1,000,000; then above.
def amount_band_table() -> list[tuple[str, int]]:
    """(label, ordinal) of every approved-amount band, low to high."""
    labels = ["Below 50000"]
    for lo in range(50000, 500000, 50000):
        labels.append(f"{lo + 1}-{lo + 50000}")
    labels += ["500001-1000000", "Above 1000000"]
    return [(label, i + 1) for i, label in enumerate(labels)]


def amount_band(x) -> Column:
    """Label of :func:`amount_band_table` for an amount; NULL stays NULL."""
    v = col(x)
    expr = F.when(v < 50000, F.lit("Below 50000")).when(v <= 100000, F.lit("50001-100000"))
    for lo in range(100000, 500000, 50000):
        expr = expr.when(v <= lo + 50000, F.lit(f"{lo + 1}-{lo + 50000}"))
    return expr.when(v <= 1000000, F.lit("500001-1000000")).when(v.isNotNull(), F.lit("Above 1000000"))


def amount_band_ordinal(x) -> Column:
    v = col(x)
    expr = F.when(v < 50000, F.lit(1)).when(v <= 100000, F.lit(2))
    n = 3
    for lo in range(100000, 500000, 50000):
        expr = expr.when(v <= lo + 50000, F.lit(n))
        n += 1
    return expr.when(v <= 1000000, F.lit(n)).when(v.isNotNull(), F.lit(n + 1))
