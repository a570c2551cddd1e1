"""Individual steps of the load, report and refresh pipelines, each runnable in isolation.

They expose intermediate results so that a reported figure can be traced back to its input.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions import times
from coachyard.functions.feed import parse_count, parse_time, null_if_missing
from coachyard.functions.numbers import (
    rounded_percent,
    rounded_quotient,
    sum_if,
    traffic_aggregates,
)
from coachyard.jobs.dimensions import extend_dimensions
from coachyard.jobs.load import load_records
from coachyard.operators.ranking import with_position, with_rank
from coachyard.operators.star import with_ids, with_names
from coachyard.plans.context import AS_OF, HOLIDAY, open_tables, read, clone_warehouse
from coachyard.reports.routes import BUSIEST_ROUTES
from coachyard.reports.summary import daily_totals
from coachyard.schema import (
    ARRIVALS,
    CITIES,
    COMPANIES,
    DIMENSIONS,
    FEED_FIELDS,
    FLAT_DIMENSIONS,
    RECORD,
    ROUTE,
    TERMINALS,
    TIME_FIELDS,
    TRIPS,
)

_PAIR = ("terminal_id", "company_id")


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full trips table."""
    return read(spark, folder, TRIPS)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Return cities with columns renamed to match the trip and feed schemas."""
    return read(spark, folder, CITIES).selectExpr(
        "city_id AS origin_city_id", "name AS origin_city", "subregion_id"
    )


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored trips."""
    return read(spark, folder, TRIPS).agg(F.count("*").alias("total_trips"))


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Drop feed records with any missing field, leaving the values unparsed."""
    return _read_normalized_arrivals(spark, folder).dropna()


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct company names in the feed."""
    return (
        _read_normalized_arrivals(spark, folder)
        .select("company_name")
        .dropna()
        .distinct()
    )


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (city, subregion) pairs in the feed."""
    return (
        _read_normalized_arrivals(spark, folder)
        .select("origin_city", "subregion")
        .dropna()
        .distinct()
    )


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both day-first timestamps of each feed record. Unparseable values become null."""
    return read(spark, folder, ARRIVALS).select(
        *RECORD, *(parse_time(name).alias(name) for name in TIME_FIELDS)
    )


def numeric_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw passenger value with its row count and parsed 32-bit integer."""
    by_text = read(spark, folder, ARRIVALS).groupBy(F.col("passengers").alias("text"))
    return by_text.agg(F.count("*").alias("row_count")).withColumn(
        "passengers", parse_count("text")
    )


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each feed record's ids in the four flat dimensions. Missing or unknown names yield null."""
    resolved = with_ids(
        _read_normalized_arrivals(spark, folder),
        open_tables(spark, folder),
        FLAT_DIMENSIONS,
        "left",
    )
    return resolved.select(*RECORD, *(table.key for table in FLAT_DIMENSIONS))


def left_join_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each feed record's city id by the composite key (city, subregion); null if unmatched."""
    resolved = with_ids(
        _read_normalized_arrivals(spark, folder),
        open_tables(spark, folder),
        [CITIES],
        "left",
    )
    return resolved.select(*RECORD, "origin_city", "subregion", "origin_city_id")


def dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign new companies surrogate keys above the current maximum and return the full dimension."""
    with clone_warehouse(spark, folder, linked=[COMPANIES]).changing() as draft:
        extend_dimensions(draft, read(spark, folder, ARRIVALS), [COMPANIES])
    return draft.read(COMPANIES)


def fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Append feed records with known dimension members, then count trips and distinct ids to check uniqueness."""
    warehouse = clone_warehouse(spark, folder, linked=[*DIMENSIONS, TRIPS])
    load_records(warehouse, read(spark, folder, ARRIVALS), add_members=False)
    return warehouse.read(TRIPS).selectExpr(
        "count(*) AS total_trips", "count(DISTINCT trip_id) AS distinct_ids"
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's passenger count joined with its terminal and company names."""
    enriched = with_names(
        read(spark, folder, TRIPS), open_tables(spark, folder), [TERMINALS, COMPANIES]
    )
    return enriched.select("trip_id", "terminal_name", "company_name", "passengers")


def group_count_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips and sum passengers by terminal and company."""
    return read(spark, folder, TRIPS).groupBy(*_PAIR).agg(*traffic_aggregates())


def window_partition_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return passenger totals by terminal and company, alongside each terminal's total."""
    return _ranked_companies(spark, folder).select(
        *_PAIR, "total_passengers", "terminal_passengers"
    )


def window_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Rank companies by passengers within each terminal, breaking ties by lowest id."""
    return _ranked_companies(spark, folder).select(
        *_PAIR, "total_passengers", "company_rank"
    )


def percent_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's percentage share of a terminal's passengers."""
    share = rounded_percent("total_passengers", "terminal_passengers").alias(
        "market_share_pct"
    )
    return _ranked_companies(spark, folder).select(*_PAIR, share)


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic per terminal and company, sorted by terminal, passengers descending, then company."""
    return group_count_sum(spark, folder).orderBy(
        "terminal_id", F.desc("total_passengers"), "company_id"
    )


def cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each terminal's company count and its top company's passenger total using chained CTEs."""
    return spark.sql(
        """
        WITH carried AS (
            SELECT terminal_id, company_id, sum(passengers) AS passengers FROM {trips} GROUP BY ALL
        ), markets AS (
            SELECT terminal_id, count(*) AS company_count, max(passengers) AS leader_passengers,
                   sum(passengers) AS total_passengers
            FROM carried GROUP BY ALL
        )
        SELECT *, total_passengers - leader_passengers AS other_passengers FROM markets
        """,
        trips=read(spark, folder, TRIPS),
    )


def extract_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by arrival hour."""
    return (
        read(spark, folder, TRIPS)
        .groupBy(times.arrival_hour())
        .agg(*traffic_aggregates())
    )


def between_hours(
    spark: SparkSession, folder: str, hours: tuple[int, int] = times.PEAK_HOURS[0]
) -> DataFrame:
    """Aggregate traffic by terminal within an inclusive hour range, defaulting to the morning peak."""
    filtered_trips = read(spark, folder, TRIPS).filter(
        times.arrival_hour().between(*hours)
    )
    return filtered_trips.groupBy("terminal_id").agg(*traffic_aggregates())


def time_band(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by route and time band (peak or off-peak)."""
    return (
        read(spark, folder, TRIPS)
        .groupBy(*ROUTE, times.time_band(times.arrival_hour()))
        .agg(*traffic_aggregates())
    )


def conditional_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Sum passengers by route, pivoted to one column per time band."""
    is_peak = times.is_peak(times.arrival_hour())
    by_route = read(spark, folder, TRIPS).groupBy(*ROUTE)
    return by_route.agg(
        sum_if(is_peak, "passengers").alias("peak_passengers"),
        sum_if(~is_peak, "passengers").alias("offpeak_passengers"),
        F.sum("passengers").alias("total_passengers"),
    )


def column_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak minus off-peak passengers for each route."""
    difference = "peak_passengers - offpeak_passengers AS peak_minus_offpeak"
    return conditional_pivot(spark, folder).selectExpr(*ROUTE, difference)


def window_global_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all routes by passengers. Ties share a rank and leave a gap."""
    ranked = with_rank(_route_totals(spark, folder), "total_passengers")
    return ranked.selectExpr(*ROUTE, "total_passengers", "rank AS route_rank")


def top_k(spark: SparkSession, folder: str, limit: int = BUSIEST_ROUTES) -> DataFrame:
    """Return the top `limit` routes by passengers, breaking ties by lowest ids."""
    return (
        _route_totals(spark, folder)
        .orderBy(F.desc("total_passengers"), *ROUTE)
        .limit(limit)
    )


def to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by arrival date."""
    return (
        read(spark, folder, TRIPS)
        .groupBy(times.arrival_date())
        .agg(*traffic_aggregates())
    )


def filter_day_group(
    spark: SparkSession,
    folder: str,
    day: date = HOLIDAY,
    terminal_id: int | None = None,
    company_id: int | None = None,
) -> DataFrame:
    """Return the source trips for a day's summary, optionally filtered by terminal and company."""
    trips = open_tables(spark, folder).read(TRIPS, [day])
    for column, value in zip(_PAIR, (terminal_id, company_id)):
        if value is not None:
            trips = trips.filter(F.col(column) == value)
    return trips


def scalar_count_sum(
    spark: SparkSession, folder: str, day: date = HOLIDAY
) -> DataFrame:
    """Return one day's trip count and passenger total, or 0 and null if it has no trips."""
    return filter_day_group(spark, folder, day).agg(*traffic_aggregates())


def duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trip's signed duration in minutes."""
    return read(spark, folder, TRIPS).select("trip_id", times.duration_minutes())


def avg_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrounded mean duration by terminal and company."""
    return (
        read(spark, folder, TRIPS)
        .groupBy(*_PAIR)
        .agg(F.avg(times.duration_minutes()).alias("mean_minutes"))
    )


def round_half_away(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total minutes, trip count and mean duration per summary key, using the summary's rounding."""
    grouped = read(spark, folder, TRIPS).groupBy(times.arrival_date(), *_PAIR)
    totals = grouped.agg(
        F.sum(times.duration_minutes()).alias("total_minutes"),
        F.count("*").alias("total_trips"),
    )
    return totals.withColumn(
        "avg_minutes", rounded_quotient(F.col("total_minutes"), F.col("total_trips"))
    )


def audit_timestamp(
    spark: SparkSession, folder: str, day: date = HOLIDAY, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows that a one-day refresh would upsert, with `updated_at` set to `as_of`."""
    return daily_totals(filter_day_group(spark, folder, day)).withColumn(
        "updated_at", times.timestamp_ntz_literal(as_of)
    )


def _read_normalized_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, ARRIVALS).select(
        *RECORD, *(null_if_missing(name).alias(name) for name in FEED_FIELDS)
    )


def _ranked_companies(spark: SparkSession, folder: str) -> DataFrame:
    order_by = [F.desc("total_passengers"), "company_id"]
    ranked = with_position(
        group_count_sum(spark, folder), ["terminal_id"], order_by, "total_passengers"
    )
    return ranked.withColumnsRenamed(
        {"position": "company_rank", "group_total": "terminal_passengers"}
    )


def _route_totals(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read(spark, folder, TRIPS)
        .groupBy(*ROUTE)
        .agg(F.sum("passengers").alias("total_passengers"))
    )
