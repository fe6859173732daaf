"""Column-level building blocks: cleaners for dirty text and calendar helpers."""

from panelkit.functions.calendar import decade, is_leap_year
from panelkit.functions.text import (
    MARKER,
    clean_label,
    loose_key,
    normalize_name,
    parse_decimal,
    parse_month,
    parse_reading,
    strip_marker,
)

__all__ = [
    "MARKER",
    "clean_label",
    "decade",
    "is_leap_year",
    "loose_key",
    "normalize_name",
    "parse_decimal",
    "parse_month",
    "parse_reading",
    "strip_marker",
]
