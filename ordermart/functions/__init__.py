"""Column expressions shared by the operators; built-in Spark expressions but for Unicode composition."""

from ordermart.functions.exprs import (
    arg_min_struct,
    calendar_days_between,
    checked_decimal,
    composed,
    day_of_week_sunday_zero,
    exact_mean,
    half_even_quotient,
    month_start,
    round_half_up,
    safe_ratio,
)

__all__ = [
    "arg_min_struct",
    "calendar_days_between",
    "checked_decimal",
    "composed",
    "day_of_week_sunday_zero",
    "exact_mean",
    "half_even_quotient",
    "month_start",
    "round_half_up",
    "safe_ratio",
]
