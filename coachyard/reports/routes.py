"""Route reports: passenger volume and service regularity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachyard.functions.numbers import percent, sum_if
from coachyard.functions.times import (
    PEAK_HOURS,
    HourRanges,
    arrival_date,
    arrival_hour,
    ntz_epoch_seconds,
    is_peak,
    on_days,
    whole_minutes,
)
from coachyard.operators.ranking import with_position
from coachyard.operators.star import alias_dimension_columns
from coachyard.schema import CITIES, ROUTE, TERMINALS
from coachyard.sources.scratch import materialize

BUSIEST_ROUTES = 100


def route_peak_ranking(
    trips: DataFrame,
    cities: DataFrame,
    terminals: DataFrame,
    limit: int = BUSIEST_ROUTES,
    peak_hours: HourRanges = PEAK_HOURS,
) -> DataFrame:
    """Return the routes with the most passengers, split into peak and off-peak demand.

    Routes are grouped by name, so cities with the same name in different subregions are merged.
    """
    totals = (
        trips.groupBy(*ROUTE)
        .agg(*passengers_by_band(peak_hours))
        .join(alias_dimension_columns(CITIES, cities), "origin_city_id")
        .join(alias_dimension_columns(TERMINALS, terminals), "terminal_id")
        .groupBy("origin_city", "terminal_name")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("total_passengers", "peak_passengers")
            )
        )
    )
    return rank_routes(totals, limit)


def passengers_by_band(peak_hours: HourRanges = PEAK_HOURS) -> list[Column]:
    """Return aggregate expressions for total passengers and passengers arriving in peak hours."""
    return [
        F.sum("passengers").alias("total_passengers"),
        sum_if(is_peak(arrival_hour(), peak_hours), "passengers").alias(
            "peak_passengers"
        ),
    ]


def rank_routes(totals: DataFrame, limit: int = BUSIEST_ROUTES) -> DataFrame:
    """Rank the top `limit` routes, given `passengers_by_band` totals per route name. Ties share a rank.

    The limit never drops a route that outranks a retained one, so ranking after it gives the same ranks and
    sorts at most `limit` rows in a single task.
    """
    order_by = [F.desc("total_passengers"), "origin_city", "terminal_name"]
    top_routes = totals.orderBy(*order_by).limit(limit)
    return top_routes.select(
        F.rank().over(Window.orderBy(F.desc("total_passengers"))).alias("route_rank"),
        "origin_city",
        "terminal_name",
        "total_passengers",
        "peak_passengers",
        F.expr("total_passengers - peak_passengers AS offpeak_passengers"),
        F.expr("2 * peak_passengers - total_passengers AS peak_minus_offpeak"),
    ).orderBy(*order_by)


def route_pareto(trips: DataFrame) -> DataFrame:
    """Rank all routes by descending passenger count, with their cumulative share of all passengers."""
    totals = trips.groupBy(*ROUTE).agg(F.sum("passengers").alias("total_passengers"))
    numbered = with_position(
        totals, [], [F.desc("total_passengers"), *ROUTE], "total_passengers"
    )
    ranks = numbered.groupBy("total_passengers").agg(
        F.min("position").alias("route_rank")
    )
    return numbered.join(materialize(ranks), "total_passengers").select(
        *totals.columns,
        "route_rank",
        F.col("position").alias("route_position"),
        F.col("running_total").alias("cumulative_passengers"),
        percent("running_total", "group_total").alias("cumulative_pct"),
    )


def holiday_uplift(trips: DataFrame, holiday: date, weeks: int = 4) -> DataFrame:
    """Compare each route's passengers on a holiday with its mean for the same weekday in the preceding weeks."""
    baseline_days = [
        holiday - timedelta(weeks=offset) for offset in range(1, weeks + 1)
    ]
    is_holiday = on_days("arrived_at", [holiday])
    return (
        trips.filter(on_days("arrived_at", [holiday, *baseline_days]))
        .groupBy(*ROUTE)
        .agg(
            sum_if(is_holiday, "passengers").alias("holiday_passengers"),
            (sum_if(~is_holiday, "passengers") / weeks).alias("usual_passengers"),
        )
        .withColumn(
            "uplift",
            F.expr(
                "IF(usual_passengers > 0, holiday_passengers / usual_passengers, NULL)"
            ),
        )
    )


def route_headways(trips: DataFrame) -> DataFrame:
    """Summarize each route's headways (gaps between consecutive same-day arrivals) and expected wait time.

    Simultaneous arrivals are pre-aggregated, so a window partition has at most one row per minute of the day.
    """
    arrivals = trips.groupBy(*ROUTE, "arrived_at").count()
    prev_arrival = F.lag("arrived_at").over(
        Window.partitionBy(*ROUTE, F.to_date("arrived_at")).orderBy("arrived_at")
    )
    gap_stats = (
        arrivals.withColumn(
            "gap",
            whole_minutes(
                ntz_epoch_seconds("arrived_at") - ntz_epoch_seconds(prev_arrival)
            ),
        )
        .groupBy(*ROUTE)
        .agg(
            F.expr("sum(count - 1) + count(gap) AS gap_count"),
            F.expr("coalesce(sum(gap), 0) AS minutes"),
            F.expr("coalesce(max(gap), 0) AS longest"),
            F.expr("sum(gap * gap) AS squares"),
        )
    )
    return gap_stats.filter("gap_count > 0").selectExpr(
        *ROUTE,
        "gap_count",
        "minutes / gap_count AS mean_gap_minutes",
        "int(longest) AS max_gap_minutes",
        "try_divide(squares, 2 * minutes) AS expected_wait_minutes",
    )


def service_gaps(trips: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` days with no arrivals from a city, between two days with service."""
    service_dates = trips.select("origin_city_id", arrival_date()).distinct()
    next_service_date = F.lead("arrival_date").over(
        Window.partitionBy("origin_city_id").orderBy("arrival_date")
    )
    return (
        service_dates.withColumn("next_served", next_service_date)
        .selectExpr(
            "origin_city_id",
            "date_add(arrival_date, 1) AS gap_start",
            "date_sub(next_served, 1) AS gap_end",
            "datediff(next_served, arrival_date) - 1 AS gap_days",
        )
        .filter(F.col("gap_days") >= min_days)
    )
