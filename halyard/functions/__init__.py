"""Scalar Column functions: JVM-side expressions that stay inside whole-stage
codegen (no Python per row)."""

from halyard.functions.scalar import (
    asset_age,
    clock_hour,
    date_from_parts,
    day_part,
    digits_year,
    empty_to_null,
    has_element,
    is_bad_number,
    month_label,
    nan_to_null,
    parse_local_time,
    pip_scale,
    recency_months,
    safe_corr,
    week_of_month,
)

__all__ = [
    "asset_age", "clock_hour", "date_from_parts", "day_part", "digits_year",
    "empty_to_null", "has_element", "is_bad_number", "month_label", "nan_to_null",
    "parse_local_time", "pip_scale", "recency_months", "safe_corr", "week_of_month",
]
