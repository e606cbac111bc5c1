"""Column expressions shared by every job; all are built-in Spark functions."""

from resalekit.functions.numeric import percent_change, round_exact_mean, round_half_away, round_ratio
from resalekit.functions.parse import parse_month_strict, safe_double, safe_long, is_valid_month
from resalekit.functions.text import UNICODE_WHITESPACE, normalize_key, trim_text
from resalekit.functions.geojson import first_candidate

__all__ = [
    "UNICODE_WHITESPACE",
    "first_candidate",
    "is_valid_month",
    "normalize_key",
    "parse_month_strict",
    "percent_change",
    "round_exact_mean",
    "round_half_away",
    "round_ratio",
    "safe_double",
    "safe_long",
    "trim_text",
]
