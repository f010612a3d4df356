"""Reusable column expressions (Column -> Column), all built-in and codegen-friendly."""

from retail_mart.functions.dates import (
    date_key,
    date_key_in_range,
    iso_weekday,
    month_start,
    utc_day,
    week_start,
)
from retail_mart.functions.text import (
    digits_only,
    digits_to_int,
    digits_to_long,
    empty_to_null,
    is_decimal_text,
    lenient_int,
    parse_bit,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_true_false,
    priority_rank,
    same_text,
    strict_int,
    title_case,
)

__all__ = [
    "date_key",
    "date_key_in_range",
    "digits_only",
    "digits_to_int",
    "digits_to_long",
    "empty_to_null",
    "is_decimal_text",
    "iso_weekday",
    "lenient_int",
    "month_start",
    "parse_bit",
    "parse_date",
    "parse_decimal",
    "parse_flag",
    "parse_true_false",
    "priority_rank",
    "same_text",
    "strict_int",
    "title_case",
    "utc_day",
    "week_start",
]
