"""Calendar fields of a UTC timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar fields a user may derive from a time column, by name.
CALENDAR_FIELDS = ["hour", "day", "month", "year", "dayofweek", "weekday", "dayofyear", "week", "quarter", "date"]


def calendar_field(ts: Column, name: str) -> Column:
    """One calendar field: dayofweek/weekday count 0 = Monday, week is the ISO 8601 week."""
    fields = {
        "hour": F.hour(ts), "day": F.dayofmonth(ts), "month": F.month(ts), "year": F.year(ts),
        "dayofweek": F.weekday(ts), "weekday": F.weekday(ts), "dayofyear": F.dayofyear(ts),
        "week": F.weekofyear(ts), "quarter": F.quarter(ts), "date": F.to_date(ts),
    }
    if name not in fields:
        raise ValueError(f"unknown calendar field {name!r}; choose from {CALENDAR_FIELDS}")
    return fields[name]


def calendar_columns(ts: Column, names: list[str]) -> dict[str, Column]:
    return {n: calendar_field(ts, n) for n in names}
