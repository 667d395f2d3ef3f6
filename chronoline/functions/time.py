"""Time arithmetic on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoline.settings import MAX_TS_MS, MIN_TS_MS


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, rounded down (independent of time zone)."""
    return F.unix_millis(ts)


def window_start(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ms``.

    The remainder is taken non-negative, so with 5000 ms windows 4999 falls in
    window 0, 5000 in 5000 and -1 in -5000.
    """
    return ms - F.pmod(ms, F.lit(size_ms))


def in_event_time_range(ts_ms: Column) -> Column:
    """Whether ``ts_ms`` maps to a timestamp (years 1 to 9999)."""
    return ts_ms.between(MIN_TS_MS, MAX_TS_MS)


def event_time(ts_ms: Column) -> Column:
    """The UTC instant ``ts_ms`` after the epoch, null when out of range."""
    return F.when(in_event_time_range(ts_ms), F.timestamp_millis(ts_ms))
