"""Date and time expressions over CRM text timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of CRM timestamps.
CRM_TS_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Millisecond ISO form with a numeric offset, e.g. 2024-01-02T03:04:05.000+0000.
ISO_MS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
DAY_PATTERN = "yyyy-MM-dd"
MINUTE_PATTERN = "yyyy-MM-dd HH:mm"
FOLDER_MINUTE_PATTERN = "yyyy-MM-dd-HH-mm"


def as_of_text(as_of: str | datetime) -> str:
    """Normalise an ``as_of`` argument to ``yyyy-MM-dd HH:mm:ss`` (UTC)."""
    if isinstance(as_of, datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    return str(as_of)


def as_of_ts(as_of: str | datetime) -> Column:
    """``as_of`` as a session-zone (UTC) timestamp literal."""
    return F.to_timestamp(F.lit(as_of_text(as_of)), CRM_TS_PATTERN)


def as_of_ntz(as_of: str | datetime) -> Column:
    """``as_of`` as a timestamp without time zone, for wall-clock columns."""
    return F.to_timestamp_ntz(F.lit(as_of_text(as_of)), F.lit(CRM_TS_PATTERN))


def crm_ts(col: Column | str) -> Column:
    """Read a CRM text timestamp; malformed text fails the query (ANSI mode)."""
    return F.to_timestamp(F.col(col) if isinstance(col, str) else col, CRM_TS_PATTERN)


def iso_ms(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd'T'HH:mm:ss.SSS+0000`` in UTC."""
    return F.date_format(ts, ISO_MS_PATTERN)


def later_of(a: Column, b: Column) -> Column:
    """The later of two timestamps, NULL when either is NULL.

    Spark's ``greatest`` skips NULLs; the repair rule must not.
    """
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def whole_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """Whole units (hours, days, ...) from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(unit_seconds * 1_000_000)).cast("bigint")
