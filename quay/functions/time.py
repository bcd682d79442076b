"""Event-time window helpers: bounds and lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def window_bounds(window: Column | str) -> list[Column]:
    """``start_ts`` and ``end_ts`` of a window struct."""
    w = _c(window)
    return [w.getField("start").alias("start_ts"), w.getField("end").alias("end_ts")]


def current_window_key(start: Column | str, end: Column | str, key: Column | str) -> Column:
    """``<start> <end>_<key>`` with both times as ``yyyy-MM-ddTHH:mm:ss``; NULL key gives NULL."""
    return F.concat(
        F.date_format(_c(start), KEY_TIME_FORMAT),
        F.lit(" "),
        F.date_format(_c(end), KEY_TIME_FORMAT),
        F.lit("_"),
        _c(key),
    )


def previous_window_key(start: Column | str, key: Column | str, size_s: int, slide_s: int) -> Column:
    """The current key of the same key's window one slide earlier."""
    prev_start = _c(start) - F.make_dt_interval(secs=F.lit(slide_s))
    prev_end = prev_start + F.make_dt_interval(secs=F.lit(size_s))
    return current_window_key(prev_start, prev_end, key)
