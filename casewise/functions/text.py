"""Text expressions: names, compound keys and numeric suffixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First name, a space, last name; a NULL part becomes empty text."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def key_parent(c, sep: str = "/") -> Column:
    """Text before the first separator, or all of it when there is none."""
    return F.substring_index(col(c), sep, 1)


def key_child_text(c, sep: str = "/") -> Column:
    """Text after the first separator; NULL when there is no separator."""
    s = col(c)
    pos = F.instr(s, sep)
    return F.when(pos > 0, s.substr(pos + F.lit(len(sep)), F.length(s)))


def key_child_number(c, sep: str = "/") -> Column:
    """The text after the first separator as an integer; NULL if absent or not a number."""
    return key_child_text(c, sep).try_cast("int")


def numeric_suffix(c, start: int) -> Column:
    """The text from the ``start``-th character on, as an integer (NULL if not a number)."""
    s = col(c)
    return s.substr(F.lit(start), F.length(s)).try_cast("int")
