"""Event-time windows aligned to the Unix epoch in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_INTERVAL = "5 seconds"
WINDOW_LENGTH = "10 seconds"
WINDOW_SLIDE = "5 seconds"


def tumbling_window(ts: Column | str, length: str = BATCH_INTERVAL) -> Column:
    """``struct<start, end>`` of the tumbling window ``[start, start + length)`` holding ``ts``."""
    return F.window(ts, length)


def sliding_window(
    ts: Column | str, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> Column:
    """Sliding windows of ``length`` every ``slide``; a row belongs to ``length / slide`` windows."""
    return F.window(ts, length, slide)
