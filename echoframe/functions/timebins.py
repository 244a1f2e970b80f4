"""Time intervals and bin starts as integer microsecond arithmetic."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {"s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}
MINUTE_US = _UNITS_US["min"]
DAY_US = _UNITS_US["d"]


def interval_us(text: str | int) -> int:
    """Width of an interval such as ``'5min'``, ``'1h'``, ``'30s'`` or ``'1d'`` in microseconds."""
    if isinstance(text, int):
        return text
    m = re.fullmatch(r"\s*(\d+)\s*(s|min|h|d)\s*", text)
    if not m:
        raise ValueError(f"unsupported interval {text!r}; use <n>s, <n>min, <n>h or <n>d")
    return int(m.group(1)) * _UNITS_US[m.group(2)]


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_bin_us(t_us: Column, width_us: int, origin_us: Column | int = 0) -> Column:
    """Start of the left-closed bin of ``width`` holding ``t`` counted from ``origin``."""
    origin = origin_us if isinstance(origin_us, Column) else F.lit(origin_us)
    return t_us - F.pmod(t_us - origin, F.lit(width_us))


def bin_start(ts: Column, width: str | int) -> Column:
    """Bin start for bins aligned to midnight UTC.

    The epoch is a midnight, so for widths that divide a day epoch-aligned
    bins are midnight-aligned on every day.
    """
    w = interval_us(width)
    if DAY_US % w:
        raise ValueError("midnight-aligned bins need a width that divides a day; use an explicit origin")
    return F.timestamp_micros(floor_bin_us(micros(ts), w))


def day_start_us(t_us: Column) -> Column:
    return floor_bin_us(t_us, DAY_US)
