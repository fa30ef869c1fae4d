"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Runs are scheduled for Fridays at 07:45 UTC, with a 900-second timeout.
RUN_WEEKDAY = "Friday"
RUN_START_SECONDS = 7 * 3600 + 45 * 60
RUN_TIMEOUT_SECONDS = 900
RUN_TIMEOUT_INTERVAL = f"INTERVAL {RUN_TIMEOUT_SECONDS} SECONDS"


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def scheduled_start(run_date: Column | str = "run_date") -> Column:
    """Return the scheduled start timestamp for a run date."""
    return F.timestamp_seconds(
        F.unix_date(run_date).cast("bigint") * SECONDS_PER_DAY + RUN_START_SECONDS
    )


def add_microsecond(timestamp: Column | str) -> Column:
    """Add one microsecond, giving the next representable timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + 1)


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1
