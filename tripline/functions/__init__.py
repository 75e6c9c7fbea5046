"""Column expressions shared by the operators."""

from tripline.functions.columns import (
    date_parts,
    file_month_bounds,
    file_name,
    landing_path,
    monthly_file_month,
    pickup_date,
    positive_flag,
    rebase_path,
    safe_ratio,
    strip_unicode_space,
    wait_seconds,
)

__all__ = [
    "date_parts",
    "file_month_bounds",
    "file_name",
    "landing_path",
    "monthly_file_month",
    "pickup_date",
    "positive_flag",
    "rebase_path",
    "safe_ratio",
    "strip_unicode_space",
    "wait_seconds",
]
