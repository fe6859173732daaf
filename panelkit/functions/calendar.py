"""Calendar helpers on integer year columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_leap_year(year: Column | str) -> Column:
    """Gregorian leap year: divisible by 4, and not by 100 unless by 400."""
    y = F.col(year) if isinstance(year, str) else year
    return (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))


def decade(year: Column | str) -> Column:
    """The year rounded down to a multiple of ten (1990 for 1990-1999)."""
    y = F.col(year) if isinstance(year, str) else year
    return (y - F.pmod(y, F.lit(10))).cast("int")


def epoch_wall_clock() -> Column:
    """1970-01-01 00:00 as a time-zone-free timestamp literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def wall_clock_instant(col: Column | str) -> Column:
    """A time-zone-free timestamp as the instant it names in UTC.

    Streaming watermarks and windows need instants (``TIMESTAMP``). The
    instant is assembled from the wall-clock fields with an explicit UTC
    zone, so it does not depend on the session time zone and never shifts
    across daylight-saving changes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def wall_clock_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a time-zone-free timestamp."""
    return F.unix_micros(wall_clock_instant(col))


def instant_wall_clock(col: Column | str) -> Column:
    """The inverse of :func:`wall_clock_instant`: an instant as UTC wall-clock time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch_wall_clock())
