"""Column expressions shared by the reports (all built-in Spark SQL)."""

from casewise.functions.calendar import (as_timestamp, day_in_period, days_from_hours, fiscal_quarter, fiscal_year,
                                         hour_index, hours_between, month_label, month_start, on_or_after_day,
                                         short_month_label)
from casewise.functions.rules import (age_band, amount_band, amount_band_ordinal, amount_band_table, band_by_upper,
                                      classify, code_owner, score_answer)
from casewise.functions.text import full_name, key_child_number, key_child_text, key_parent, numeric_suffix

__all__ = [
    "as_timestamp", "day_in_period", "days_from_hours", "fiscal_quarter", "fiscal_year", "hour_index",
    "hours_between", "month_label", "month_start", "on_or_after_day", "short_month_label", "age_band",
    "amount_band", "amount_band_ordinal", "amount_band_table", "band_by_upper", "classify", "code_owner",
    "score_answer", "full_name", "key_child_number", "key_child_text", "key_parent", "numeric_suffix",
]
