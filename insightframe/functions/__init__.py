"""Column expressions shared by the operators and analyses."""

from insightframe.functions.calendar import (
    add_days, age_day_part, days_between, midpoint, month_name, month_name_of_number,
    parse_date, parse_timestamp, time_is_valid, two_digit_month, weekday_name,
    weekday_number, year_month,
)
from insightframe.functions.numeric import (
    decimal_mean, int_divide, null_flag, pct_change, positive_ratio, round_half_even, round_half_up,
    safe_ratio,
)
from insightframe.functions.text import (
    contains_all, nan_to_null, normalize_text, parse_number, regex_flag, strip_text,
)

__all__ = [
    "add_days", "age_day_part", "contains_all", "days_between", "decimal_mean", "int_divide", "midpoint",
    "month_name", "month_name_of_number", "nan_to_null", "normalize_text", "null_flag",
    "parse_date", "parse_number", "parse_timestamp", "pct_change", "positive_ratio",
    "regex_flag", "round_half_even", "round_half_up", "safe_ratio", "strip_text",
    "time_is_valid", "two_digit_month", "weekday_name", "weekday_number", "year_month",
]
