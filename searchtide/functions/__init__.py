"""Column expressions used across loads and reports."""

from searchtide.functions.dates import (
    date_parts,
    month_key,
    month_label,
    month_start,
    observation_date,
    parse_month_key,
    ts_in_range,
    year_range,
)
from searchtide.functions.text import (
    axis_bounds,
    category_name,
    clean_legacy_keyword,
    interest_value,
    keyword_form,
    keyword_text,
    timeframe,
)

__all__ = [
    "axis_bounds",
    "category_name",
    "clean_legacy_keyword",
    "date_parts",
    "interest_value",
    "keyword_form",
    "keyword_text",
    "month_key",
    "month_label",
    "month_start",
    "observation_date",
    "parse_month_key",
    "timeframe",
    "ts_in_range",
    "year_range",
]
