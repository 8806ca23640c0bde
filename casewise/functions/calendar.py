"""Calendar expressions: April-March fiscal periods, month labels, hour counts.

All of them are built-in Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise.functions.text import col as _col



def _name(c) -> str | None:
    """The quoted SQL name of a column given by name, else None."""
    return "`" + c.replace("`", "``") + "`" if isinstance(c, str) else None


def _two_digits(n: Column) -> Column:
    return F.lpad((n % 100).cast("string"), 2, "0")


# The calendar helpers below are written once as SQL text when they get a
# column name: one expression object instead of a chain of calls, which keeps
# plan building cheap for wide reports with many period columns.

def fiscal_year(ts, start_month: int = 4) -> Column:
    """'FY23-24' for 2023-04-01 .. 2024-03-31; NULL for a NULL date."""
    shift = start_month - 1
    name = _name(ts)
    if name:
        y = f"year(add_months(to_date({name}), {-shift}))"
        return F.expr(f"concat('FY', lpad(cast({y} % 100 as string), 2, '0'), '-', "
                      f"lpad(cast(({y} + 1) % 100 as string), 2, '0'))")
    start = F.year(F.add_months(F.to_date(_col(ts)), -shift))
    return F.concat(F.lit("FY"), _two_digits(start), F.lit("-"), _two_digits(start + 1))


def fiscal_quarter(ts, start_month: int = 4) -> Column:
    """'Q1' for the first three months of the fiscal year (April-June) .. 'Q4'."""
    name = _name(ts)
    if name:
        return F.expr(f"concat('Q', cast(quarter(add_months(to_date({name}), {-(start_month - 1)})) as string))")
    shifted = F.add_months(F.to_date(_col(ts)), -(start_month - 1))
    return F.concat(F.lit("Q"), F.quarter(shifted).cast("string"))


def month_label(ts) -> Column:
    """Two-digit month and its English name, e.g. '04 ( April )'."""
    name = _name(ts)
    if name:
        return F.expr(f"concat(lpad(cast(month({name}) as string), 2, '0'), ' ( ', date_format({name}, 'MMMM'), ' )')")
    c = _col(ts)
    return F.concat(F.lpad(F.month(c).cast("string"), 2, "0"), F.lit(" ( "), F.date_format(c, "MMMM"), F.lit(" )"))


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def short_month_label(ts) -> Column:
    """Three-letter month and two-digit year, e.g. 'Jan-24'."""
    return F.date_format(_col(ts), "MMM-yy")


def hour_index(ts) -> Column:
    """Whole hours since 1970-01-01 00:00 of a time without zone cut to the
    hour, from its own date and hour fields (the session time zone and
    daylight-saving changes never enter)."""
    name = _name(ts)
    if name:
        return F.expr(f"datediff(to_date({name}), DATE'1970-01-01') * 24 + hour({name})").cast("bigint")
    c = _col(ts)
    return (F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")) * 24 + F.hour(c)).cast("bigint")


def hours_between(start, end) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: both ends are cut to
    the hour first, so 10:59 -> 11:01 counts 1. Signed; NULL if either is NULL."""
    return hour_index(end) - hour_index(start)


def microseconds_between(start: str, end: str) -> Column:
    """Exact time from one column to another, both without zone, so daylight-saving changes never enter."""
    day = [f"hour({c}) * 3600000000 + minute({c}) * 60000000L + cast(extract(SECOND FROM {c}) * 1000000 AS bigint)"
           for c in (start, end)]
    return F.expr(f"datediff({end}, {start}) * 86400000000 + ({day[1]}) - ({day[0]})")


def round_half_up(x: Column, digits: int = 0) -> Column:
    """Round halves away from zero (Spark's ``round``)."""
    return F.round(x, digits)


def days_from_hours(hours: Column, digits: int | None = 0) -> Column:
    """Hours divided by 24; rounded to ``digits`` places unless ``digits`` is None."""
    days = hours.cast("double") / F.lit(24.0)
    return days if digits is None else F.round(days, digits)


def as_timestamp(value) -> Column:
    """A literal date or timestamp as ``timestamp_ntz``."""
    return F.lit(str(value)).cast("timestamp_ntz")


def _day_start(day) -> str:
    text = str(day)
    return f"{text} 00:00:00" if len(text) == 10 else text


def on_or_after_day(ts, day) -> Column:
    """``ts`` falls on ``day`` or later (a plain timestamp bound, so it reaches the Parquet scan)."""
    return _col(ts) >= as_timestamp(_day_start(day))


def day_in_period(ts, first_day, last_day) -> Column:
    """``ts`` falls on a calendar day from ``first_day`` to ``last_day``, inclusive.

    Written as a half-open timestamp range [first_day, last_day + 1 day) so the
    bounds are pushed into the Parquet scan.
    """
    import datetime as _dt

    end = _dt.date.fromisoformat(str(last_day)[:10]) + _dt.timedelta(days=1)
    c = _col(ts)
    return (c >= as_timestamp(_day_start(first_day))) & (c < as_timestamp(f"{end.isoformat()} 00:00:00"))


def previous_day_bounds(as_of) -> tuple[str, str]:
    """Start of the calendar day before ``as_of``'s day and start of ``as_of``'s day."""
    import datetime as _dt

    day = _dt.date.fromisoformat(str(as_of)[:10])
    prev = day - _dt.timedelta(days=1)
    return f"{prev.isoformat()} 00:00:00", f"{day.isoformat()} 00:00:00"
