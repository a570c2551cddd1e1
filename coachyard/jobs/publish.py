"""Jobs that publish reports and a denormalized trips table for downstream consumers."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coachyard.functions.times import (
    arrival_date,
    arrival_hour,
    duration_minutes,
    time_band,
)
from coachyard.jobs.load import LoadReport, write_records
from coachyard.jobs.summary import refresh_day, write_days
from coachyard.jobs.upkeep import reset_core_tables
from coachyard.operators.star import with_names
from coachyard.reports.market import market_share
from coachyard.reports.routes import route_peak_ranking
from coachyard.reports.summary import daily_report
from coachyard.schema import (
    CITIES,
    COMPANIES,
    DAILY_STATS,
    FEED_FIELDS,
    TERMINALS,
    TRIPS,
)
from coachyard.session import run_concurrently
from coachyard.sources.csv_feed import read_records
from coachyard.sources.scratch import scratch_scope
from coachyard.sources.tables import TableSource
from coachyard.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)


def rebuild_from_files(
    spark: SparkSession, path: str, root: str, day: date, as_of: datetime | None = None
) -> LoadReport:
    """Reset the warehouse at `root`, load the CSV files at `path`, refresh one day's summary and write the reports.

    Readers see the previous version until every step succeeds. If `path` is missing, the warehouse is unchanged.
    """
    with scratch_scope(spark):
        records_df = read_records(spark, path)
        with Warehouse.create(spark, root).changing() as draft:
            reset_core_tables(draft)
            report = write_records(draft, records_df)
            write_days(draft, [day], as_of)
            write_reports(draft, day)
    log.info("Rebuilt %s with %d trips", root, report.trips.count)
    return report


def build_standard_reports(tables: TableSource, day: date) -> dict[str, DataFrame]:
    """Build the market share, peak route and daily reports, keyed by name."""
    trips_df, terminals_df, companies_df, cities_df = map(
        tables.read, (TRIPS, TERMINALS, COMPANIES, CITIES)
    )
    return {
        "market_share": market_share(trips_df, terminals_df, companies_df),
        "route_peak_ranking": route_peak_ranking(trips_df, cities_df, terminals_df),
        "daily_report": daily_report(
            tables.read(DAILY_STATS, [day]), terminals_df, companies_df, day
        ),
    }


def write_reports(draft: Draft, day: date) -> None:
    """Write each standard report to a table of the same name."""
    reports = build_standard_reports(draft, day)
    run_concurrently(draft.spark, lambda name: draft.save(name, reports[name]), reports)


def refresh_and_report_day(
    warehouse: Warehouse, day: date, as_of: datetime | None = None
) -> tuple[int, DataFrame]:
    """Refresh the summary for `day`, then return the warehouse's total trip count and that day's report."""
    trip_count = warehouse.read(TRIPS).count()
    log.info("The warehouse holds %d trips", trip_count)
    refresh_day(warehouse, day, as_of)
    tables = warehouse.draft()
    summary_df = tables.read(DAILY_STATS, [day])
    return trip_count, daily_report(
        summary_df, tables.read(TERMINALS), tables.read(COMPANIES), day
    )


def trip_details(tables: TableSource) -> DataFrame:
    """Enrich each trip with its dimension names, arrival date, arrival hour, time band and duration."""
    return with_names(tables.read(TRIPS), tables).select(
        "trip_id",
        *FEED_FIELDS,
        arrival_date(),
        arrival_hour(),
        time_band(arrival_hour()),
        duration_minutes(),
    )


def export_trip_details(warehouse: Warehouse) -> DataFrame:
    """Overwrite the `trip_details` table, partitioned by arrival date, and return its contents."""
    with warehouse.changing() as draft:
        write_result = draft.save(
            "trip_details", trip_details(draft), day_of="arrival_date"
        )
    return write_result.read()
