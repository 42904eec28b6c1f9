"""Column expressions: strict parsing, exact fixed-point means, text and calendar rules."""

from quarry.functions.core import (
    EXACT_SCALE,
    MISSING_TOKENS,
    base_name,
    change_case,
    date_weekday_in_zone,
    element_of,
    exact_mean,
    exact_sum,
    exact_total,
    find_first,
    format_record,
    integer_mean,
    is_missing_text,
    parse_iso_instant,
    parse_timestamp,
    recode,
    replace_patterns,
    sentinel_to_null,
    split_field,
    strict_double,
    strict_long,
    to_json_line,
    wall_clock,
    weekday_in_zone,
    utc_date,
    year_of,
    zip_by_first,
)

__all__ = [
    "EXACT_SCALE",
    "MISSING_TOKENS",
    "base_name",
    "change_case",
    "date_weekday_in_zone",
    "element_of",
    "exact_mean",
    "exact_sum",
    "exact_total",
    "find_first",
    "format_record",
    "integer_mean",
    "is_missing_text",
    "parse_iso_instant",
    "parse_timestamp",
    "recode",
    "replace_patterns",
    "sentinel_to_null",
    "split_field",
    "strict_double",
    "strict_long",
    "to_json_line",
    "wall_clock",
    "weekday_in_zone",
    "utc_date",
    "year_of",
    "zip_by_first",
]
