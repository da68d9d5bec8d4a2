"""Event-time parsing and time labels, as column expressions.

All parsing is strict: text in any other shape, or naming an impossible date
or time, gives null instead of an error, so one bad record never stops a
stream. Results are read in the session time zone, which the jobs set to UTC.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time with zero to six fraction digits, e.g. 2026-03-04T13:45:00.000
ISO_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
ISO_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
# Compact form of exactly fourteen digits, e.g. 20260304134500
COMPACT_TIME_REGEX = r"^\d{14}\z"
COMPACT_TIME_PATTERN = "yyyyMMddHHmmss"
# A date alone, or followed by T and a time of day.
DATE_REGEX = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"

# Label of the event hour, e.g. 2026/03/04 13
HOUR_LABEL_PATTERN = "yyyy/MM/dd HH"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_time(text: Column | str) -> Column:
    """ISO date-time text -> timestamp, null for any other text."""
    t = _col(text)
    return F.when(t.rlike(ISO_TIME_REGEX), F.try_to_timestamp(t, F.lit(ISO_TIME_PATTERN)))


def parse_compact_time(text: Column | str) -> Column:
    """Fourteen-digit yyyyMMddHHmmss text -> timestamp, null for any other text."""
    t = _col(text)
    return F.when(t.rlike(COMPACT_TIME_REGEX), F.try_to_timestamp(t, F.lit(COMPACT_TIME_PATTERN)))


def parse_event_time(text: Column | str, accept_compact: bool = True) -> Column:
    """Event time from text in the ISO form or, when accepted, the compact form."""
    iso = parse_iso_time(text)
    return F.coalesce(iso, parse_compact_time(text)) if accept_compact else iso


def parse_date(text: Column | str) -> Column:
    """yyyy-MM-dd, alone or followed by T and a time -> date; other text -> null."""
    t = _col(text)
    return F.when(t.rlike(DATE_REGEX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def time_label(ts: Column | str, pattern: str = HOUR_LABEL_PATTERN) -> Column:
    """Format a timestamp with a date-time pattern; null stays null."""
    return F.date_format(_col(ts), pattern)


def hour_label(ts: Column | str) -> Column:
    """The event hour as yyyy/MM/dd HH."""
    return time_label(ts, HOUR_LABEL_PATTERN)


def window_start(ts: Column | str, size_seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the fixed window of ``size_seconds`` holding ``ts``; windows are
    aligned to whole multiples of the size from the epoch (plus an offset).

    A plain expression rather than ``window()``: used as a grouping key it keeps
    late rows counted, because Spark does not treat it as the event-time column.
    """
    micros = F.unix_micros(_col(ts)) - F.lit(offset_seconds * 1_000_000)
    size = F.lit(size_seconds * 1_000_000)
    start = micros - F.pmod(micros, size) + F.lit(offset_seconds * 1_000_000)
    return F.timestamp_micros(start)


def label_udf(fn: Callable, return_type: str = "string") -> Callable[[Column], Column]:
    """Wrap a caller's Python label function (for labels no pattern can express)
    as an Arrow-batched UDF that passes nulls through without calling it. The function
    gets the session's local time, whatever zone the workers or the driver are in."""

    def guarded(value):
        return None if value is None else fn(value)

    udf = F.udf(guarded, return_type, useArrow=True)
    return lambda c: udf(_col(c).cast("timestamp_ntz"))
