"""Event-time windows over record timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = "1 hour"
QUARTER_HOUR = "15 minutes"


def hour_start(ts: str = "broker_ts") -> Column:
    """Start of the whole UTC hour holding ``ts`` (epoch-aligned, independent of the session time zone)."""
    return F.window(ts, HOUR).start


def sliding_windows(ts: str = "broker_ts", length: str = HOUR, every: str = QUARTER_HOUR) -> Column:
    """The windows of ``length`` starting at every multiple of ``every`` that hold ``ts``."""
    return F.window(ts, length, every)
