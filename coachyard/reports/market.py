"""Market share reports: each company's share of passengers by terminal and route."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachyard.functions.numbers import (
    traffic_rollup_aggregates,
    percent,
    rounded_percent,
    sum_if,
    traffic_aggregates,
)
from coachyard.functions.times import (
    HOUR,
    MINUTE,
    arrival_date,
    arrival_hour,
    in_month,
    time_band,
    week_start,
)
from coachyard.operators.ranking import top_n_per_group, with_position
from coachyard.operators.star import alias_dimension_columns
from coachyard.operators.timeline import in_overlapping_blocks
from coachyard.schema import COMPANIES, ROUTE, SERVICE, TERMINALS


def market_share(
    trips: DataFrame, terminals: DataFrame, companies: DataFrame
) -> DataFrame:
    """Rank the companies within each terminal by passengers, with their trip count and percentage share."""
    totals = (
        trips.groupBy("terminal_id", "company_id")
        .agg(*traffic_aggregates())
        .join(alias_dimension_columns(TERMINALS, terminals), "terminal_id")
        .join(alias_dimension_columns(COMPANIES, companies), "company_id")
        .groupBy("terminal_name", "company_name")
        .agg(*traffic_rollup_aggregates())
    )
    return rank_companies(totals).orderBy("terminal_name", "company_rank")


def rank_companies(totals: DataFrame) -> DataFrame:
    """Compute ranks and market shares from traffic totals per terminal name and company name.

    Ties are broken by company name. Shares are null for a terminal with no passengers.
    """
    order_by = [F.desc("total_passengers"), "company_name"]
    return with_position(
        totals, ["terminal_name"], order_by, "total_passengers"
    ).select(
        "terminal_name",
        F.expr("int(position) AS company_rank"),
        "company_name",
        "total_trips",
        "total_passengers",
        rounded_percent("total_passengers", "group_total").alias("market_share_pct"),
    )


def weekly_market_share(trips: DataFrame) -> DataFrame:
    """Return each company's share and rank per terminal and week, with the previous calendar week's values."""
    week = week_start(arrival_date()).alias("week_start")
    totals = trips.groupBy(week, "terminal_id", "company_id").agg(
        F.sum("passengers").alias("total_passengers")
    )
    order_by = [F.desc("total_passengers"), "company_id"]
    ranked = with_position(
        totals, ["week_start", "terminal_id"], order_by, "total_passengers"
    ).select(
        *totals.columns,
        rounded_percent("total_passengers", "group_total").alias("market_share_pct"),
        F.expr("int(position) AS company_rank"),
    )
    company_window = Window.partitionBy("terminal_id", "company_id").orderBy(
        "week_start"
    )
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(company_window)) == 7
    )
    return ranked.withColumns(
        {
            "previous_share_pct": F.when(
                is_consecutive_week, F.lag("market_share_pct").over(company_window)
            ),
            "previous_rank": F.when(
                is_consecutive_week, F.lag("company_rank").over(company_window)
            ),
        }
    )


def route_top_companies(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N companies per route and time band, with their share of that market's passengers."""
    market_keys = [*ROUTE, "time_band"]
    totals = trips.groupBy(*SERVICE, time_band(arrival_hour())).agg(
        F.sum("passengers").alias("total_passengers")
    )
    market_totals = totals.groupBy(*market_keys).agg(
        F.sum("total_passengers").alias("market_passengers")
    )
    top_companies = top_n_per_group(
        totals, market_keys, [F.desc("total_passengers"), "company_id"], top_n
    )
    return top_companies.join(market_totals, market_keys).select(
        *market_keys,
        F.col("position").alias("company_rank"),
        "company_id",
        "total_passengers",
        rounded_percent("total_passengers", "market_passengers").alias("share_pct"),
    )


def route_concentration(trips: DataFrame) -> DataFrame:
    """Compute each route's top market share and Herfindahl-Hirschman index, excluding trips with no passengers."""
    service_totals = (
        trips.filter("passengers > 0")
        .groupBy(*SERVICE)
        .agg(F.sum("passengers").alias("carried"))
    )
    route_stats = service_totals.groupBy(*ROUTE).agg(
        F.count("*").alias("company_count"),
        F.sum("carried").alias("total_passengers"),
        F.max("carried").alias("most"),
        F.sum(F.pow("carried", 2)).alias("squares"),
    )
    return route_stats.select(
        *ROUTE,
        "company_count",
        "total_passengers",
        percent("most", "total_passengers").alias("leader_share_pct"),
        F.expr("squares / pow(total_passengers, 2) * 10000 AS hhi"),
    )


def route_entry_exit(
    trips: DataFrame, month_before: date, month_after: date
) -> DataFrame:
    """Classify each company as having entered, left or stayed on each route between two months."""
    is_before = in_month("arrived_at", month_before)
    is_after = in_month("arrived_at", month_after)
    status_sql = "CASE WHEN trips_before = 0 THEN 'entered' WHEN trips_after = 0 THEN 'left' ELSE 'stayed' END"
    return (
        trips.filter(is_before | is_after)
        .groupBy(*SERVICE)
        .agg(
            F.count_if(is_before).alias("trips_before"),
            F.count_if(is_after).alias("trips_after"),
            (sum_if(is_after, "passengers") - sum_if(is_before, "passengers")).alias(
                "passenger_change"
            ),
        )
        .withColumn("status", F.expr(status_sql))
    )


def rival_departures(trips: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Count how often each service departs within `within_minutes` of another company on the same route.

    To avoid a self-join, competing departures are computed as all of the route's departures in the time window
    minus the company's own. Both are sliding window sums over per-minute counts.
    """
    radius = within_minutes * MINUTE
    departures = trips.groupBy(*SERVICE, "departed_at").count()
    blocks = in_overlapping_blocks(
        departures, "departed_at", max(2 * HOUR, 4 * radius), radius, radius
    )

    def count_nearby_departures(*keys: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy("block", *keys)
            .orderBy("second")
            .rangeBetween(-radius, radius)
        )

    return (
        blocks.withColumn("everybody", count_nearby_departures(*ROUTE))
        .withColumn("rivals", F.col("everybody") - count_nearby_departures(*SERVICE))
        .filter("at_home")
        .groupBy(*SERVICE)
        .agg(
            F.sum("count").alias("total_trips"),
            sum_if(F.col("rivals") > 0, "count").alias("contested_trips"),
            F.expr("sum(count * rivals) AS rival_pairs"),
        )
    )
