"""Trip duration statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import (
    arrival_hour,
    avg_minutes,
    duration_minutes,
    has_plausible_duration,
    is_peak,
    on_days,
)
from coachyard.operators.propagation import fit_factors
from coachyard.operators.quantiles import exact_percentiles
from coachyard.schema import ROUTE, SERVICE
from coachyard.sources.scratch import materialize


def avg_trip_minutes(
    trips: DataFrame, day: date, terminal_id: int, company_id: int
) -> int | None:
    """Return the mean trip duration for an arrival date, terminal and company, or None if no trips match."""
    pair_filter = (F.col("terminal_id") == terminal_id) & (
        F.col("company_id") == company_id
    )
    return (
        trips.filter(on_days("arrived_at", [day]) & pair_filter)
        .agg(avg_minutes())
        .first()[0]
    )


def avg_trip_minutes_by_pair(trips: DataFrame, day: date) -> DataFrame:
    """Compute one day's `avg_trip_minutes` for every (terminal, company) pair with a trip on any date."""
    return trips.groupBy("terminal_id", "company_id").agg(
        avg_minutes(on_days("arrived_at", [day]))
    )


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute each route's exact p50, p90 and p95 durations and its schedule buffer ratio (p95 / p50)."""
    durations = trips.select(*ROUTE, duration_minutes()).filter("duration_minutes > 0")
    percentiles = {"p50_minutes": 50, "p90_minutes": 90, "p95_minutes": 95}
    return (
        exact_percentiles(durations, ROUTE, "duration_minutes", percentiles)
        .withColumnRenamed("row_count", "trip_count")
        .withColumn("buffer_ratio", F.expr("p95_minutes / p50_minutes"))
    )


def peak_delay_by_route(trips: DataFrame) -> DataFrame:
    """Compare mean peak and off-peak durations by route, excluding implausible durations."""
    durations = trips.filter(has_plausible_duration()).select(
        *ROUTE, duration_minutes(), is_peak(arrival_hour()).alias("peak")
    )
    route_stats = durations.groupBy(*ROUTE).agg(
        F.expr("count_if(peak) AS peak_trips"),
        F.expr("count_if(NOT peak) AS offpeak_trips"),
        F.expr("avg(duration_minutes) FILTER (WHERE peak) AS peak_minutes"),
        F.expr("avg(duration_minutes) FILTER (WHERE NOT peak) AS offpeak_minutes"),
    )
    return route_stats.withColumn(
        "peak_ratio", F.expr("peak_minutes / offpeak_minutes")
    )


def trip_duration_outliers(trips: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return trips with durations more than `iqr_multiplier` IQRs below their route's Q1 or above its Q3."""
    durations = trips.select("trip_id", *ROUTE, duration_minutes())
    quartiles = exact_percentiles(
        durations, ROUTE, "duration_minutes", {"q1_minutes": 25, "q3_minutes": 75}
    )
    minutes = F.col("duration_minutes")
    q1 = F.col("q1_minutes")
    q3 = F.col("q3_minutes")
    margin = (q3 - q1) * iqr_multiplier
    direction = F.when(minutes > q3 + margin, "slow").when(
        minutes < q1 - margin, "fast"
    )
    return (
        durations.join(materialize(quartiles), list(ROUTE))
        .select(*durations.columns, q1, q3, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )


def company_pace_factors(trips: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each company's travel time relative to others on the same routes. A factor above 1 is slower.

    A trip's duration is modelled as its route's base time multiplied by its company's factor.
    """
    service_totals = materialize(
        trips.filter(has_plausible_duration())
        .groupBy(*SERVICE)
        .agg(F.count("*").alias("trips"), F.sum(duration_minutes()).alias("minutes"))
    )
    _, factors = fit_factors(
        service_totals, ROUTE, ["company_id"], "trips", "minutes", iterations
    )
    company_totals = service_totals.groupBy("company_id").agg(
        F.sum("trips").alias("trip_count")
    )
    return company_totals.join(
        factors.withColumnRenamed("factor", "pace_factor"), "company_id"
    )
