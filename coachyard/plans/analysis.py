"""Reports on markets, routes, demand and travel times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coachyard.plans.context import (
    DECEMBER,
    HOLIDAY,
    NOVEMBER,
    create_empty_warehouse,
    read,
    read_all,
)
from coachyard.reports import demand, durations, estimates, market, network, routes
from coachyard.schema import (
    CITIES,
    COMPANIES,
    SUBREGIONS,
    TERMINALS,
    TRIPS,
    VEHICLE_CLASSES,
)


def market_share(spark: SparkSession, folder: str) -> DataFrame:
    """The companies of each terminal, ranked by passengers, with their shares."""
    return market.market_share(*read_all(spark, folder, TRIPS, TERMINALS, COMPANIES))


def route_peak_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 busiest routes with peak and off-peak passenger counts."""
    return routes.route_peak_ranking(*read_all(spark, folder, TRIPS, CITIES, TERMINALS))


def weekly_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's market share and rank per terminal and week."""
    return market.weekly_market_share(read(spark, folder, TRIPS))


def route_top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three companies per route and time band."""
    return market.route_top_companies(read(spark, folder, TRIPS))


def route_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market concentration per route."""
    return market.route_concentration(read(spark, folder, TRIPS))


def route_entry_exit(
    spark: SparkSession, folder: str, before: date = NOVEMBER, after: date = DECEMBER
) -> DataFrame:
    """Report the companies that entered, left or stayed on each route between two months."""
    return market.route_entry_exit(read(spark, folder, TRIPS), before, after)


def rival_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each service departs within ten minutes of a competitor."""
    return market.rival_departures(read(spark, folder, TRIPS))


def route_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all routes by volume and compute their cumulative passenger share."""
    return routes.route_pareto(read(spark, folder, TRIPS))


def holiday_uplift(
    spark: SparkSession, folder: str, holiday: date = HOLIDAY
) -> DataFrame:
    """Compare each route's holiday passenger count with the previous four weeks."""
    return routes.holiday_uplift(read(spark, folder, TRIPS), holiday)


def route_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the frequency and regularity of each route's arrivals."""
    return routes.route_headways(read(spark, folder, TRIPS))


def service_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of three or more days with no arrivals from a city."""
    return routes.service_gaps(read(spark, folder, TRIPS))


def subregion_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up traffic by city and subregion, with a grand total."""
    return demand.subregion_rollup(*read_all(spark, folder, TRIPS, CITIES, SUBREGIONS))


def vehicle_class_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by every combination of terminal, vehicle class and time band."""
    return demand.vehicle_class_cube(
        *read_all(spark, folder, TRIPS, TERMINALS, VEHICLE_CLASSES)
    )


def terminal_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each terminal's demand by weekday and hour."""
    return demand.terminal_hourly_profile(*read_all(spark, folder, TRIPS, TERMINALS))


def terminal_busiest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find the busiest 60-minute window per terminal and day."""
    return demand.terminal_busiest_hour(read(spark, folder, TRIPS))


def city_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's daily passenger count with weekly and monthly trend metrics."""
    return demand.city_demand_trend(read(spark, folder, TRIPS))


def fleet_on_road(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of vehicles in transit per company and vehicle class."""
    return demand.fleet_on_road(read(spark, folder, TRIPS))


def route_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and upper percentiles of travel time per route."""
    return durations.route_duration_percentiles(read(spark, folder, TRIPS))


def peak_delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's additional travel time during peak hours."""
    return durations.peak_delay_by_route(read(spark, folder, TRIPS))


def trip_duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips whose duration is an outlier for their route."""
    return durations.trip_duration_outliers(read(spark, folder, TRIPS))


def company_pace_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's pace factor, adjusted for route length."""
    return durations.company_pace_factors(read(spark, folder, TRIPS))


def closest_rivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's top three competitors by route overlap."""
    return network.closest_rivals(read(spark, folder, TRIPS))


def competition_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of companies linked by shared routes."""
    return network.competition_groups(read(spark, folder, TRIPS))


def network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the network centrality of each company and origin city."""
    return network.network_rank(read(spark, folder, TRIPS))


def balance_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Scale November's route flows to match December's city and terminal totals."""
    balanced = network.balance_flow_matrix(
        read(spark, folder, TRIPS), NOVEMBER, DECEMBER
    )
    return balanced.withColumnsRenamed(
        {"trips_before": "november_trips", "trips_after": "december_trips"}
    )


def approx_distinct_services(spark: SparkSession, folder: str) -> DataFrame:
    """Store a small sketch per terminal and day, and estimate distinct services from the stored sketches."""
    with create_empty_warehouse(spark).changing() as draft:
        sketches = draft.save(
            "service_sketches", estimates.service_sketches(read(spark, folder, TRIPS))
        )
    return estimates.distinct_services(sketches.read())


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of travel time per terminal and time band."""
    return estimates.duration_quantiles(read(spark, folder, TRIPS))


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter routes, which account for roughly 0.25% or more of all trips."""
    return estimates.heavy_routes(read(spark, folder, TRIPS))


def sample_trips_by_company(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return a 2% random sample of trips, stratified by company, with sampling weights."""
    return estimates.sample_trips_by_company(read(spark, folder, TRIPS), seed=seed)
