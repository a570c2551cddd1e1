"""Data quality checks and cleanup for incoming and stored data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.jobs import cleanup, staging, summary
from coachyard.operators.star import TRIP_DIMENSIONS
from coachyard.plans.context import (
    AS_OF,
    HOLIDAY,
    create_empty_warehouse,
    open_tables,
    read,
    read_all,
    clone_warehouse,
)
from coachyard.reports import feed_quality, integrity
from coachyard.reports.summary import named_summary
from coachyard.schema import (
    ARRIVALS,
    COMPANIES,
    DAILY_STATS,
    STAGED_TRIPS,
    TERMINALS,
    TRIPS,
)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged batches that satisfy all constraints, and return each batch's outcome."""
    warehouse = clone_warehouse(spark, folder, linked=[*TRIP_DIMENSIONS, TRIPS])
    return staging.append_batches(warehouse, read(spark, folder, STAGED_TRIPS))


def table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged trips by id, and return the inserted and updated trips."""
    warehouse = clone_warehouse(spark, folder, linked=[*TRIP_DIMENSIONS, TRIPS])
    return staging.upsert_trips(warehouse, read(spark, folder, STAGED_TRIPS))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Report nulls in required columns for each staged batch."""
    return integrity.staged_nulls(read(spark, folder, STAGED_TRIPS))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged trip ids that would violate the primary key constraint."""
    return integrity.staged_id_clashes(*read_all(spark, folder, STAGED_TRIPS, TRIPS))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged foreign keys with no matching dimension member."""
    return integrity.staged_orphans(
        read(spark, folder, STAGED_TRIPS), open_tables(spark, folder)
    )


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming names and passenger counts that exceed their column limits."""
    return integrity.oversized_values(*read_all(spark, folder, ARRIVALS, STAGED_TRIPS))


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Report the constraint violations that would exist if all staged trips were appended without validation."""
    return integrity.audit_constraints(
        open_tables(spark, folder), read(spark, folder, STAGED_TRIPS)
    )


def unused_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find dimension members that no trip references."""
    return integrity.unused_members(open_tables(spark, folder))


def implausible_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Report implausible durations and passenger counts per company."""
    return integrity.implausible_trips(read(spark, folder, TRIPS))


def company_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster companies whose names are transitively linked by single-character edits."""
    return integrity.company_name_clusters(read(spark, folder, COMPANIES))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each field of the incoming records."""
    return feed_quality.feed_profile(read(spark, folder, ARRIVALS))


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lateness of incoming records per terminal."""
    return feed_quality.feed_lateness(read(spark, folder, ARRIVALS))


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the incoming records against the stored trips."""
    return feed_quality.feed_reconciliation(
        read(spark, folder, ARRIVALS), open_tables(spark, folder)
    )


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming files that duplicate an earlier file."""
    return feed_quality.resent_files(read(spark, folder, ARRIVALS))


def suggest_member_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match unknown incoming names to existing dimension members."""
    return feed_quality.suggest_member_names(
        read(spark, folder, ARRIVALS), open_tables(spark, folder)
    )


def remove_duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the trips and return the removed duplicates."""
    return cleanup.remove_duplicate_trips(
        clone_warehouse(spark, folder, linked=[TRIPS])
    )


def retract_files(
    spark: SparkSession,
    folder: str,
    received_on: date = HOLIDAY + timedelta(days=1),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load and summarise the incoming records, retract one day's files a day later, and return the summary."""
    warehouse = create_empty_warehouse(spark)
    arrivals = read(spark, folder, ARRIVALS)
    summary.load_and_refresh(warehouse, arrivals, as_of)
    files = arrivals.groupBy("file_id").agg(
        F.to_date(F.min("received_at")).alias("received_on")
    )
    cleanup.retract_files(
        warehouse,
        files.filter(F.col("received_on") == received_on),
        as_of + timedelta(days=1),
    )
    return named_summary(
        *map(warehouse.draft().read, (DAILY_STATS, TERMINALS, COMPANIES))
    )


def merge_company_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the spelling variants of companies, and count each company's trips before and after."""
    warehouse = clone_warehouse(spark, folder, linked=[COMPANIES, TRIPS])

    def count_trips_by_company(count_col: str) -> DataFrame:
        return (
            warehouse.read(TRIPS)
            .groupBy("company_id")
            .agg(F.count("*").alias(count_col))
        )

    before = count_trips_by_company("trips_before")
    companies = cleanup.merge_company_variants(warehouse)
    after = count_trips_by_company("trips_after")
    return (
        companies.join(before, "company_id", "left")
        .join(after, "company_id", "left")
        .fillna(0)
    )
