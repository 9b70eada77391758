"""Day, week and elapsed-time arithmetic in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal or column."""
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def midnight(day: Column) -> Column:
    """The instant that starts ``day`` (UTC)."""
    return day.cast("timestamp")


def monday(value: Column) -> Column:
    """The Monday on or before the UTC date of a timestamp or date."""
    return F.trunc(F.to_date(value), "week")


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def window_start(since: Column, started_at: Column) -> Column:
    """Start of a sync's fetch window: midnight of ``since``, or midnight of the
    run date minus seven days when the caller omitted ``since``."""
    return midnight(F.coalesce(since, F.date_sub(F.to_date(started_at), 7)))


def org_of(repo: Column) -> Column:
    """The owning organisation: the text before the first '/', or the whole name."""
    return F.substring_index(repo, "/", 1)
