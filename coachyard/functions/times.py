"""Wall-clock date and time expressions, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachyard.functions.numbers import rounded_quotient

type HourRanges = Sequence[tuple[int, int]]

# Inclusive ranges of peak arrival hours, and the labels for the two time bands.
PEAK_HOURS = ((6, 9), (16, 19))
PEAK, OFF_PEAK = "Pico", "Valle"

MINUTE, HOUR, DAY = 60, 3600, 86400
MAX_PLAUSIBLE_MINUTES = 1440
# Above this many date ranges, an IN lookup is cheaper than evaluating each range predicate.
MAX_DAY_RANGES = 32


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `lit` would interpret the datetime in the local time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def ntz_epoch_seconds(timestamp: Column | str) -> Column:
    """Return wall-clock seconds since the Unix epoch, treating every day as 24 hours."""
    return F.unix_timestamp(timestamp)


def on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a date or timestamp falls on one of `days`, using ranges for Parquet predicate pushdown."""
    days, one_day = set(days), timedelta(days=1)
    starts = sorted(day for day in days if day == date.min or day - one_day not in days)
    ends = sorted(day for day in days if day == date.max or day + one_day not in days)
    day = f"CAST({column} AS DATE)"
    if len(starts) > MAX_DAY_RANGES:
        return F.expr(f"{day} IN ({', '.join(map(_date_literal, sorted(days)))})")
    range_predicates = (
        f"{day} >= {_date_literal(start)} AND {day} <= {_date_literal(end)}"
        for start, end in zip(starts, ends)
    )
    return F.expr(" OR ".join(range_predicates) or "false")


def in_month(column: str, month: date) -> Column:
    """Check whether a date or timestamp falls in the given date's month, using a range for predicate pushdown."""
    day = f"CAST({column} AS DATE)"
    start = _date_literal(month.replace(day=1))
    return F.expr(f"{day} >= {start} AND {day} < add_months({start}, 1)")


def arrives_before(day: date | None) -> Column:
    """Check whether a trip arrives before the start of `day`. Always true if `day` is None."""
    return (
        F.expr(f"arrived_at < TIMESTAMP_NTZ '{day.isoformat()}'")
        if day
        else F.lit(True)
    )


def arrival_date() -> Column:
    """Return the arrival date, which is the date a trip is attributed to."""
    return F.to_date("arrived_at").alias("arrival_date")


def arrival_hour() -> Column:
    return F.hour("arrived_at").alias("arrival_hour")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def is_peak(hour: Column, peak_hours: HourRanges = PEAK_HOURS) -> Column:
    """Check whether `hour` falls in one of the inclusive `peak_hours` ranges."""
    hour_literals = (str(h) for start, end in peak_hours for h in range(start, end + 1))
    return F.array_contains(
        F.expr(f"CAST(array({', '.join(hour_literals)}) AS ARRAY<INT>)"), hour
    )


def time_band(hour: Column, peak_hours: HourRanges = PEAK_HOURS) -> Column:
    """Label an hour of the day as `PEAK` or `OFF_PEAK`."""
    return (
        F.when(is_peak(hour, peak_hours), PEAK).otherwise(OFF_PEAK).alias("time_band")
    )


def duration_seconds() -> Column:
    """Return the seconds from departure to arrival, which can be zero or negative for bad records."""
    return ntz_epoch_seconds("arrived_at") - ntz_epoch_seconds("departed_at")


def duration_minutes() -> Column:
    return whole_minutes(duration_seconds()).alias("duration_minutes")


def whole_minutes(seconds: Column) -> Column:
    return F.call_function("div", seconds, F.lit(MINUTE))


def has_plausible_duration() -> Column:
    """Check whether a trip lasts at least a minute and at most a day."""
    return duration_minutes().between(1, MAX_PLAUSIBLE_MINUTES)


def avg_minutes(condition: Column | None = None) -> Column:
    """Average the trip durations, optionally filtered by `condition`, rounding only the result to minutes.

    Returns null if no trips match.
    """
    seconds = (
        duration_seconds()
        if condition is None
        else F.when(condition, duration_seconds())
    )
    return (
        rounded_quotient(F.sum(seconds), F.count(seconds) * MINUTE)
        .cast("int")
        .alias("avg_minutes")
    )


def _date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"
