"""Column functions: text cleaning, dates, categories and test statistics."""

from recallkit.functions.columns import (
    blank_to_null,
    classify_text,
    count_missing,
    days_between,
    format_date,
    format_decimal,
    map_region,
    matches_any_like,
    merged_spelling,
    parse_date,
    proper_case,
    recode_values,
    spelling_key,
    year_prefix,
)
from recallkit.functions.stats import binomial_two_sided_half, chi2_upper_tail, normal_two_sided, t_two_sided

__all__ = [
    "binomial_two_sided_half",
    "blank_to_null",
    "chi2_upper_tail",
    "classify_text",
    "count_missing",
    "days_between",
    "format_date",
    "format_decimal",
    "map_region",
    "matches_any_like",
    "merged_spelling",
    "normal_two_sided",
    "parse_date",
    "proper_case",
    "recode_values",
    "spelling_key",
    "t_two_sided",
    "year_prefix",
]
