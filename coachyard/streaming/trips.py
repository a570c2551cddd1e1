"""Streaming jobs over typed trips. Late trips are never dropped; they update previously written results."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coachyard.functions.numbers import traffic_aggregates
from coachyard.functions.times import MINUTE
from coachyard.jobs.summary import write_totals
from coachyard.operators.frames import collect_distinct_days
from coachyard.operators.star import alias_dimension_columns
from coachyard.operators.timeline import merge_intervals
from coachyard.operators.upsert import upsert
from coachyard.reports.summary import daily_totals
from coachyard.schema import DAILY_STATS, ROUTE, TERMINALS, Table
from coachyard.sources.warehouse import Draft
from coachyard.streaming.runner import StreamTarget

_TRAFFIC_COLUMNS = {"total_trips": "bigint", "total_passengers": "bigint"}

TERMINAL_LOAD = Table(
    "terminal_load",
    {
        "terminal_name": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        **_TRAFFIC_COLUMNS,
    },
    day_of="window_start",
)
ARRIVAL_WAVES = Table(
    "arrival_waves",
    {
        **dict.fromkeys(ROUTE, "bigint"),
        "first_arrival": "timestamp_ntz",
        "last_arrival": "timestamp_ntz",
        **_TRAFFIC_COLUMNS,
    },
    day_of="last_arrival",
)


def daily_stats(
    trips: DataFrame, target: StreamTarget, as_of: datetime | None = None
) -> StreamingQuery:
    """Upsert the summary rows affected by each micro-batch, using running totals over the whole stream.

    These totals overwrite the stored ones, so the stream must include every trip for the dates it covers.
    """

    def write_batch(draft: Draft, updates: DataFrame) -> None:
        write_totals(
            draft, updates, collect_distinct_days(updates, "arrival_date"), as_of
        )

    return target.start(daily_totals(trips), DAILY_STATS, write_batch, "update")


def terminal_load(
    trips: DataFrame,
    terminals: DataFrame,
    target: StreamTarget,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Maintain trip and passenger totals per terminal and sliding window in `TERMINAL_LOAD`."""
    window_totals = (
        trips.groupBy("terminal_id", F.window("arrived_at", length, step))
        .agg(*traffic_aggregates())
        .selectExpr(
            "terminal_id",
            "window.start AS window_start",
            "window.end AS window_end",
            *_TRAFFIC_COLUMNS,
        )
    )

    def write_batch(draft: Draft, updates: DataFrame) -> None:
        days = collect_distinct_days(updates, "window_start")
        enriched = updates.join(
            alias_dimension_columns(TERMINALS, terminals), "terminal_id"
        )
        merged = upsert(
            draft.read(TERMINAL_LOAD, days),
            enriched,
            ["terminal_name", "window_start"],
            list(_TRAFFIC_COLUMNS),
        )
        draft.replace_parts(TERMINAL_LOAD, merged, days)

    return target.start(window_totals, TERMINAL_LOAD, write_batch, "update")


def arrival_waves(
    trips: DataFrame, target: StreamTarget, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each route's arrivals into `ARRIVAL_WAVES`, with gaps of at most `gap_minutes` within a wave.

    A late trip can merge two waves at any time, so waves are never finalized and the table itself serves as state.
    Each micro-batch rewrites only the end-date partitions of waves it could affect. The gap must not exceed a day.
    """
    trip_intervals = trips.selectExpr(
        *ROUTE,
        "arrived_at AS first_arrival",
        "arrived_at AS last_arrival",
        "1L AS total_trips",
        "bigint(passengers) AS total_passengers",
    )

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        shifted_times = (
            F.expr(f"first_arrival + INTERVAL {sign * gap_minutes} MINUTES")
            for sign in (-1, 0, 1)
        )
        days = _affected_wave_days(draft, collect_distinct_days(batch, *shifted_times))
        intervals = draft.read(ARRIVAL_WAVES, days).union(batch)
        waves = merge_intervals(
            intervals,
            ROUTE,
            "first_arrival",
            "last_arrival",
            gap_minutes * MINUTE,
            list(_TRAFFIC_COLUMNS),
        )
        draft.replace_parts(ARRIVAL_WAVES, waves, days)

    return target.start(trip_intervals, ARRIVAL_WAVES, write_batch)


def _affected_wave_days(draft: Draft, days: list[date]) -> set[date]:
    """Return `days` plus the end dates of any stored waves that overlap them."""
    later_days = {
        day for day in draft.written_days(ARRIVAL_WAVES) if days and day > days[0]
    } - set(days)
    if not later_days:
        return set(days)
    wave_days = F.sequence(F.to_date("first_arrival"), F.to_date("last_arrival"))
    overlapping_waves = draft.read(ARRIVAL_WAVES, later_days).filter(
        F.arrays_overlap(wave_days, F.lit(days))
    )
    return {*days, *collect_distinct_days(overlapping_waves, "last_arrival")}
