"""Top-down forecast of daily passengers per terminal.

Terminal-level series are noisy, while the network total is stable. Weekly seasonality and trend are therefore
fitted on the network total, and the forecast is allocated to terminals by their recent share of passengers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import arrival_date, arrives_before
from coachyard.operators.frames import explode_rows
from coachyard.sources.scratch import materialize

# Exponential decay half-lives, in days, for the network level and for each terminal's share of it.
LEVEL_HALF_LIFE, SHARE_HALF_LIFE = 10, 14
# Fraction of the fitted trend that is carried into the forecast.
TREND_DAMPING = 0.5


def forecast_terminal_passengers(
    trips: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date` using only earlier trips, and join the actual passengers."""
    forecast_dates = [
        start_date + timedelta(days=offset) for offset in range(horizon_days)
    ]
    daily = materialize(
        trips.filter(arrives_before(start_date + timedelta(days=horizon_days)))
        .groupBy("terminal_id", arrival_date())
        .agg(F.sum("passengers").alias("passengers"))
    )
    history = daily.withColumn(
        "age", F.datediff(F.lit(start_date), "arrival_date")
    ).filter("age > 0")
    # Safe to collect: one row per calendar day, regardless of network size.
    network_totals = dict(history.groupBy("age").sum("passengers").collect())
    weighted_total = sum(
        passengers * 0.5 ** (age / SHARE_HALF_LIFE)
        for age, passengers in network_totals.items()
    )
    scales = _extrapolate(network_totals, range(horizon_days)) / max(
        weighted_total, 1.0
    )

    weighted_passengers = F.expr(
        f"greatest(sum(passengers * pow(0.5, age / {SHARE_HALF_LIFE})), 0) AS recent"
    )
    daily_scales = zip(forecast_dates, scales.tolist())
    scale_rows = explode_rows(
        {"arrival_date": F.lit(day), "scale": F.lit(scale)}
        for day, scale in daily_scales
    )
    return (
        history.groupBy("terminal_id")
        .agg(weighted_passengers)
        .select("*", scale_rows)
        .join(daily, ["terminal_id", "arrival_date"], "left")
        .selectExpr(
            "terminal_id",
            "arrival_date",
            "coalesce(passengers, 0) AS actual_passengers",
            "recent * scale AS forecast_passengers",
        )
    )


def _extrapolate(
    passengers_by_age: Mapping[int, int], days_ahead: Sequence[int]
) -> np.ndarray:
    """Extrapolate a daily series using weekday factors and a damped, recency-weighted linear trend."""
    ages = np.arange(1, max(passengers_by_age, default=1) + 1)
    values = np.array(
        [max(passengers_by_age.get(age, 0), 0) for age in ages], dtype=float
    )
    offsets = np.asarray(days_ahead)
    if len(ages) < 14 or not values.any():
        return np.full(len(offsets), values.mean())

    weekdays = -ages % 7
    moving_avg = np.convolve(values, np.ones(7) / 7, "valid")
    baseline = np.bincount(weekdays[3:-3], moving_avg)
    weekday_factors = np.divide(
        np.bincount(weekdays[3:-3], values[3:-3]),
        baseline,
        out=np.ones(7),
        where=baseline > 0,
    )

    weights = np.sqrt(0.5 ** (ages / LEVEL_HALF_LIFE))
    design_matrix = (
        np.column_stack([np.ones(len(ages)), -ages])
        * (weekday_factors[weekdays] * weights)[:, None]
    )
    level, slope = np.linalg.lstsq(design_matrix, values * weights, rcond=None)[0]
    return (
        np.maximum(level + TREND_DAMPING * slope * offsets, 0)
        * weekday_factors[offsets % 7]
    )
