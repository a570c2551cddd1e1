"""Reports on demand by time and location, and the fleet capacity it requires."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachyard.functions.numbers import (
    traffic_rollup_aggregates,
    percent,
    traffic_aggregates,
)
from coachyard.functions.times import (
    DAY,
    MINUTE,
    arrival_date,
    arrival_hour,
    has_plausible_duration,
    month_start,
    time_band,
    whole_minutes,
)
from coachyard.operators.star import alias_dimension_columns
from coachyard.operators.timeline import in_overlapping_blocks, peak_overlap
from coachyard.schema import CITIES, SUBREGIONS, TERMINALS, VEHICLE_CLASSES
from coachyard.sources.scratch import materialize


def subregion_rollup(
    trips: DataFrame, cities: DataFrame, subregions: DataFrame
) -> DataFrame:
    """Roll up traffic and company counts by city, subregion and overall, with each row's share of its parent."""
    grain = "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'subregion' ELSE 'all' END AS grain"
    rollup = materialize(
        trips.groupBy("origin_city_id", "company_id")
        .agg(*traffic_aggregates())
        .join(alias_dimension_columns(CITIES, cities), "origin_city_id")
        .join(alias_dimension_columns(SUBREGIONS, subregions), "subregion_id")
        .rollup("subregion", "origin_city")
        .agg(
            F.expr(grain),
            *traffic_rollup_aggregates(),
            F.count_distinct("company_id").alias("company_count"),
        )
    )
    # A rollup returns no rows for empty input, but the report must always include a grand total.
    grand_total = rollup.filter("grain = 'all'").selectExpr(
        "'all' AS grain",
        "coalesce(sum(total_trips), 0) AS total_trips",
        "sum(total_passengers) AS total_passengers",
        "coalesce(sum(company_count), 0) AS company_count",
    )
    parents = rollup.filter("grain != 'city'").selectExpr(
        "IF(grain = 'all', 'subregion', 'city') AS grain",
        "coalesce(subregion, '') AS parent",
        "total_passengers AS parent_passengers",
    )
    children = rollup.filter("grain != 'all'").unionByName(
        grand_total, allowMissingColumns=True
    )
    children = children.withColumn(
        "parent", F.expr("IF(grain = 'city', subregion, '')")
    )
    return children.join(parents, ["grain", "parent"], "left").select(
        "grain",
        "subregion",
        "origin_city",
        "total_trips",
        "total_passengers",
        "company_count",
        percent("total_passengers", "parent_passengers").alias("parent_share_pct"),
    )


def vehicle_class_cube(
    trips: DataFrame, terminals: DataFrame, vehicle_classes: DataFrame
) -> DataFrame:
    """Cube traffic and occupancy by terminal, vehicle class and time band. A null dimension means all values."""
    return (
        trips.groupBy("terminal_id", "vehicle_class_id", time_band(arrival_hour()))
        .agg(*traffic_aggregates(), F.expr("count_if(passengers = 0) AS empty_trips"))
        .join(alias_dimension_columns(TERMINALS, terminals), "terminal_id")
        .join(
            alias_dimension_columns(VEHICLE_CLASSES, vehicle_classes),
            "vehicle_class_id",
        )
        .cube("terminal_name", "vehicle_class", "time_band")
        .agg(*traffic_rollup_aggregates(), F.sum("empty_trips").alias("empty_trips"))
        .withColumn("passengers_per_trip", F.expr("total_passengers / total_trips"))
    )


def terminal_hourly_profile(trips: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return each terminal's traffic for all 168 hours of the week, ranked within each weekday (1 is Monday)."""
    weekday = (F.weekday(arrival_date()) + 1).alias("weekday")
    hourly_traffic = trips.groupBy("terminal_id", weekday, arrival_hour()).agg(
        *traffic_aggregates()
    )
    grid = terminals.selectExpr(
        "terminal_id", "explode(sequence(1, 7)) AS weekday"
    ).selectExpr("*", "explode(sequence(0, 23)) AS arrival_hour")
    rank_window = Window.partitionBy("terminal_id", "weekday").orderBy(
        F.desc("total_passengers")
    )
    return (
        grid.withColumn("time_band", time_band(F.col("arrival_hour")))
        .join(hourly_traffic, grid.columns, "left")
        .fillna(0, ["total_trips", "total_passengers"])
        .withColumn("hour_rank", F.rank().over(rank_window))
    )


def terminal_busiest_hour(trips: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find the sliding window with the most arrivals per terminal and day. Each window starts at an arrival."""
    lookahead_seconds = window_minutes * MINUTE - 1
    arrivals = trips.groupBy("terminal_id", "arrived_at").agg(*traffic_aggregates())
    window = (
        Window.partitionBy("terminal_id", "block")
        .orderBy("second")
        .rangeBetween(0, lookahead_seconds)
    )
    return (
        in_overlapping_blocks(arrivals, "arrived_at", DAY, 0, lookahead_seconds)
        .withColumns(
            {
                "trips": F.sum("total_trips").over(window),
                "carried": F.sum("total_passengers").over(window),
            }
        )
        .filter("at_home")
        .groupBy("terminal_id", "block")
        .agg(F.expr("min(struct(-trips AS lack, arrived_at, carried)) AS best"))
        .selectExpr(
            "terminal_id",
            "to_date(best.arrived_at) AS arrival_date",
            "best.arrived_at AS span_start",
            "-best.lack AS span_trips",
            "best.carried AS span_passengers",
        )
    )


def city_demand_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily passengers per city, with a 7-day moving average, 7-day lag and month-to-date sum."""
    city_window = Window.partitionBy("origin_city_id").orderBy("arrival_date")
    daily_totals = trips.groupBy("origin_city_id", arrival_date()).agg(
        F.sum("passengers").alias("passengers")
    )
    gap_filled = (
        daily_totals.withColumn(
            "stretch",
            F.datediff(F.lead("arrival_date").over(city_window), "arrival_date"),
        )
        .selectExpr("*", "explode(sequence(0, coalesce(stretch, 1) - 1)) AS later")
        .selectExpr(
            "origin_city_id",
            "date_add(arrival_date, later) AS arrival_date",
            "IF(later = 0, passengers, 0) AS passengers",
        )
    )
    rolling_total = F.sum("passengers").over(city_window.rowsBetween(-6, 0))
    month_window = Window.partitionBy(
        "origin_city_id", month_start("arrival_date")
    ).orderBy("arrival_date")
    return gap_filled.withColumns(
        {
            "mean_7_days": F.when(
                F.row_number().over(city_window) >= 7, rolling_total / 7
            ),
            "week_ago_passengers": F.lag("passengers", 7).over(city_window),
            "month_to_date": F.sum("passengers").over(month_window),
        }
    )


def fleet_on_road(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips by company and vehicle class, a lower bound on fleet size."""
    fleet_keys = ["company_id", "vehicle_class_id"]
    return peak_overlap(
        trips.filter(has_plausible_duration()), fleet_keys, "departed_at", "arrived_at"
    ).select(
        *fleet_keys,
        F.col("peak").alias("max_on_road"),
        "first_reached_at",
        whole_minutes(F.col("total_seconds")).alias("road_minutes"),
    )
