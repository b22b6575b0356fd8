"""Time conversions that do not depend on the session time zone.

Event times arrive as epoch milliseconds. Windows are computed on those integers, which is
exact for negative times too, and only converted to TIMESTAMP for output. Text is rendered
from TIMESTAMP_NTZ values built by adding the epoch offset to 1970-01-01, so the session
time zone never changes a rendered string or a calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
S_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant."""
    return F.timestamp_millis(_c(ms))


def epoch_s_to_timestamp(s: Column | str) -> Column:
    """Epoch seconds to a TIMESTAMP instant."""
    return F.timestamp_seconds(_c(s))


def floor_to(t: Column | str, size: int, offset: int = 0) -> Column:
    """Largest ``offset + k * size`` at or below ``t`` (integers; negative times included)."""
    c = _c(t)
    return c - F.pmod(c - F.lit(offset), F.lit(size))


def _ntz_from_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_text_from_ms(ms: Column | str, pattern: str = MS_PATTERN) -> Column:
    """Render epoch milliseconds as UTC text with a datetime pattern."""
    return F.date_format(_ntz_from_micros(_c(ms) * F.lit(1000)), pattern)


def utc_text_from_micros(us: Column | str, pattern: str = MS_PATTERN) -> Column:
    """Render epoch microseconds as UTC text; ``.SSS`` truncates to milliseconds."""
    return F.date_format(_ntz_from_micros(_c(us)), pattern)


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(86400000)).cast("int"))
