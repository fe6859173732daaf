"""Cleaners for the dirty text columns of landed data.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never raise on bad input: unusable text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The emoticon some senders wrap around temperature readings:
# U+0028 U+0020 U+0361 U+00B0 U+0020 U+035C U+0296 U+0020 U+0361 U+00B0 U+0029.
MARKER = "( ͡° ͜ʖ ͡°)"

# Characters that Parquet and SQL reject in column names. The first group
# becomes '_', the second is removed; everything else is kept as is.
NAME_CHARS_TO_UNDERSCORE = " ,;\n\t=-"
NAME_CHARS_TO_DROP = "{}()"

# A plain decimal number with optional sign, optionally padded with white space.
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*$"

# Month-day-year with 1-2 digit month and day and a 4-digit year.
MDY_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4}$"
MDY_FORMAT = "M-d-yyyy"

_NAME_TABLE = str.maketrans(
    {**{c: "_" for c in NAME_CHARS_TO_UNDERSCORE}, **{c: None for c in NAME_CHARS_TO_DROP}}
)


def normalize_name(name: str) -> str:
    """Make one column name safe for Parquet and SQL.

    Each space, comma, semicolon, newline, tab, '=' or '-' becomes '_';
    braces and parentheses are removed. Runs are not collapsed, and case,
    '%' and '$' survive. Applying it twice equals applying it once.
    """
    return name.translate(_NAME_TABLE)


def clean_label(col: Column | str) -> Column:
    """Canonical spelling of a hand-typed label such as a country name.

    Strips leading and trailing spaces (U+0020 only), lower-cases, then
    upper-cases the first letter of each space-separated word. Tabs, hyphens
    and accents are kept, so 'TADU-NÖRD' becomes 'Tadu-nörd'.
    """
    return F.initcap(F.trim(_col(col)))


def strip_marker(col: Column | str, marker: str = MARKER) -> Column:
    """Remove every occurrence of a literal marker (not a regular expression)."""
    return F.replace(_col(col), F.lit(marker), F.lit(""))


def parse_decimal(col: Column | str, dtype: str = "float") -> Column:
    """Read text as a number when it is a plain decimal, else NULL.

    Surrounding white space is allowed; tokens such as '-', '?', '#', free text,
    exponents, 'NaN' and empty strings give NULL. The pattern only admits
    text that the cast reads exactly, so the cast sees nothing else. The
    guard wraps the input rather than the cast, so the cast is evaluated
    unconditionally and Spark computes it once per row even when several
    output columns use it.
    """
    c = _col(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c).try_cast(dtype)


def parse_reading(col: Column | str, dtype: str = "float") -> Column:
    """Recover a temperature from a marker-wrapped or bare reading, else NULL."""
    return parse_decimal(strip_marker(col), dtype)


def parse_month(col: Column | str) -> Column:
    """Parse month-day-year text to a date; anything else (ISO, junk, invalid) is NULL.

    As in :func:`parse_decimal`, the guard wraps the input, so year and month
    taken from the same parsed date share one parse per row.
    """
    c = _col(col)
    return F.try_to_date(F.when(c.rlike(MDY_PATTERN), c), MDY_FORMAT)


def loose_key(col: Column | str) -> Column:
    """A loose matching key for names: trimmed, lower-case, inner white space collapsed."""
    return F.lower(F.trim(F.regexp_replace(_col(col), r"\s+", " ")))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
