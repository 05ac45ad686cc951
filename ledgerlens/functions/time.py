"""Time buckets.  The reports use UTC; the session time zone is pinned to it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("hour", "day", "week", "month")


def bucket_time(ts: "str | Column", grain: str = "day") -> Column:
    """Start of the hour, day, week (Monday) or month, as a timestamp."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    return F.date_trunc(grain, F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: "str | Column") -> Column:
    """Calendar date of a timestamp, in the (UTC) session time zone."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_date(ts: "str | Column") -> Column:
    """First day of the month as a date."""
    return F.trunc(utc_date(ts), "month")
