"""Refresh and query the daily summary."""

from __future__ import annotations

from datetime import date, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from coachyard.jobs import summary as jobs
from coachyard.jobs.publish import refresh_and_report_day
from coachyard.jobs.sql_access import register_avg_trip_minutes
from coachyard.plans.context import (
    AS_OF,
    HOLIDAY,
    open_tables,
    read,
    read_all,
    clone_warehouse,
)
from coachyard.reports import durations
from coachyard.reports import summary as reports
from coachyard.schema import (
    ARRIVALS,
    COMPANIES,
    DAILY_STATS,
    DIMENSIONS,
    TERMINALS,
    TRIPS,
)
from coachyard.sources.warehouse import Warehouse


def avg_trip_minutes(
    spark: SparkSession, folder: str, day: date = HOLIDAY
) -> DataFrame:
    """Compute one day's mean trip duration by terminal and company; null for pairs with no arrivals."""
    return durations.avg_trip_minutes_by_pair(read(spark, folder, TRIPS), day)


def sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Return each summary row's stored mean duration alongside the value recomputed by the SQL function."""
    register_avg_trip_minutes(read(spark, folder, TRIPS))
    return spark.sql(
        """
        SELECT stat_id, avg_minutes AS stored_minutes,
               avg_trip_minutes(arrival_date, terminal_id, company_id) AS current_minutes
        FROM {summary}
        """,
        summary=read(spark, folder, DAILY_STATS),
    )


def refresh_daily_stats(
    spark: SparkSession, folder: str, day: date = HOLIDAY, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh one day of the summary and return the full table."""
    warehouse = clone_warehouse(spark, folder, linked=[TRIPS], copied=[DAILY_STATS])
    jobs.refresh_day(warehouse, day, as_of)
    return warehouse.read(DAILY_STATS)


def backfill_daily_stats(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Simulate recovery: interrupt a backfill after its first 7-day batch, resume it and return the summary."""
    warehouse = clone_warehouse(spark, folder, linked=[TRIPS], copied=[DAILY_STATS])
    for first_batch in islice(
        jobs.written_backfill_batches(warehouse, as_of, days_per_batch=7), 1
    ):
        first_batch.publish()
    jobs.backfill(Warehouse(spark, warehouse.root), as_of)
    return warehouse.read(DAILY_STATS)


def refresh_and_report(
    spark: SparkSession, folder: str, day: date = HOLIDAY, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh one day's summary and return its report with terminal and company names."""
    warehouse = clone_warehouse(
        spark, folder, linked=[TRIPS, TERMINALS, COMPANIES], copied=[DAILY_STATS]
    )
    _, report = refresh_and_report_day(warehouse, day, as_of)
    return report


def refresh_touched_days(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load feed records, refresh the affected days and return the summary with terminal and company names."""
    warehouse = clone_warehouse(
        spark, folder, linked=[*DIMENSIONS, TRIPS], copied=[DAILY_STATS]
    )
    jobs.load_and_refresh(warehouse, read(spark, folder, ARRIVALS), as_of)
    return reports.named_summary(
        *map(warehouse.draft().read, (DAILY_STATS, TERMINALS, COMPANIES))
    )


def daily_report(spark: SparkSession, folder: str, day: date = HOLIDAY) -> DataFrame:
    """Return one day's stored summary with terminal and company names."""
    tables = open_tables(spark, folder)
    return reports.daily_report(
        tables.read(DAILY_STATS, [day]),
        tables.read(TERMINALS),
        tables.read(COMPANIES),
        day,
    )


def daily_stats_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary rows that are inconsistent with the trips table."""
    return reports.daily_stats_drift(*read_all(spark, folder, TRIPS, DAILY_STATS))


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the stored daily summary by month."""
    return reports.monthly_stats(read(spark, folder, DAILY_STATS))
