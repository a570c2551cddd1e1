"""Cleanup jobs for duplicate trips, incorrectly loaded files and inconsistent company names."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.names import fold_name
from coachyard.functions.times import arrival_date
from coachyard.jobs.load import LOADED_FILES
from coachyard.jobs.summary import write_totals
from coachyard.operators.frames import collect_distinct_days
from coachyard.reports.summary import daily_totals
from coachyard.schema import COMPANIES, DAILY_STATS, TRACED_TRIPS, TRIPS, Table
from coachyard.sources.scratch import materialize, scratch_scope
from coachyard.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)


def remove_duplicate_trips(warehouse: Warehouse) -> DataFrame:
    """Deduplicate trips that differ only by id, keeping the lowest id.

    Only date partitions with duplicates are rewritten. The removed trips are appended to `removed_trips` with
    the id of the retained trip, and returned. The summary still needs a refresh for the affected days.
    """
    dedup_columns = [column for column in TRIPS.columns if column != TRIPS.key]
    with warehouse.changing() as draft:
        trips_df = draft.read(TRIPS)
        groups_df = trips_df.groupBy(*dedup_columns).agg(
            F.min("trip_id").alias("kept_trip_id"), F.count("*").alias("copies")
        )
        duplicates_df = (
            trips_df.join(materialize(groups_df.filter("copies > 1")), dedup_columns)
            .filter("trip_id != kept_trip_id")
            .select("trip_id", "kept_trip_id", arrival_date(), "passengers")
        )
        write_result = draft.append(
            Table.like("removed_trips", duplicates_df), duplicates_df
        )
        removed_df = write_result.read()
        days = collect_distinct_days(removed_df, "arrival_date")
        draft.replace_parts(
            TRACED_TRIPS,
            draft.read(TRACED_TRIPS, days).join(removed_df, "trip_id", "left_anti"),
            days,
        )
    log.info("Removed %d duplicate trips from %d days", write_result.count, len(days))
    return removed_df


def retract_files(
    warehouse: Warehouse, files_df: DataFrame, as_of: datetime | None = None
) -> None:
    """Delete the trips from incorrectly loaded files and update the summary in a single commit.

    `files_df` has a `file_id` column matching the ledger's `source`. Only affected summary rows are recomputed and
    timestamped; those with no remaining trips are kept with totals of 0. Dimension rows are retained, and the ledger
    marks the files 'retracted'. Unknown, rejected or already retracted files are ignored.
    """
    join_keys = list(DAILY_STATS.unique)
    with scratch_scope(warehouse.spark), warehouse.changing() as draft:
        ledger_df = draft.read(LOADED_FILES)
        requested_df = files_df.selectExpr("string(file_id) AS source")
        sources_df = materialize(
            ledger_df.filter("status = 'sound'").join(
                requested_df, "source", "left_semi"
            )
        )
        if sources_df.isEmpty():
            return
        retracted_trips_df = draft.read(TRACED_TRIPS).join(
            sources_df, "source", "left_semi"
        )
        affected_keys_df = materialize(
            daily_totals(retracted_trips_df).select(join_keys)
        )
        days = collect_distinct_days(affected_keys_df, "arrival_date")
        draft.replace_parts(
            TRACED_TRIPS,
            draft.read(TRACED_TRIPS, days).join(sources_df, "source", "left_anti"),
            days,
        )

        summary_keys_df = affected_keys_df.join(
            draft.read(DAILY_STATS, days), join_keys, "left_semi"
        )
        totals_df = summary_keys_df.join(
            daily_totals(draft.read(TRIPS, days)), join_keys, "left"
        )
        write_totals(
            draft, totals_df.fillna(0, ["total_trips", "total_passengers"]), days, as_of
        )
        other_files_df = ledger_df.join(sources_df, ["source", "status"], "left_anti")
        draft.replace(
            LOADED_FILES,
            other_files_df.unionByName(
                sources_df.withColumn("status", F.lit("retracted"))
            ),
        )
    log.info("Retracted files from %d days", len(days))


def merge_company_variants(
    warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Merge companies whose names differ only in case, spacing or accents, keeping the oldest (lowest id).

    Trips and summary rows are reassigned to the surviving company. Returns every original `company_id`
    with its `folded_name` and `surviving_id`.
    """
    with warehouse.changing() as draft:
        normalized_df = draft.read(COMPANIES).withColumn(
            "folded_name", fold_name("name")
        )
        surviving_ids_df = normalized_df.groupBy("folded_name").agg(
            F.min("company_id").alias("surviving_id")
        )
        companies_df = materialize(
            normalized_df.join(materialize(surviving_ids_df), "folded_name")
        )
        id_map_df = companies_df.filter("company_id != surviving_id").select(
            "company_id", "surviving_id"
        )

        days = collect_distinct_days(
            draft.read(TRIPS).join(id_map_df, "company_id", "left_semi"), "arrived_at"
        )
        trips_df = draft.read(TRACED_TRIPS, days).join(id_map_df, "company_id", "left")
        remapped_df = trips_df.withColumn(
            "company_id", F.coalesce("surviving_id", "company_id")
        )
        draft.replace_parts(TRACED_TRIPS, remapped_df, days)
        draft.replace(COMPANIES, companies_df.filter("company_id = surviving_id"))
        _reassign_summary_rows(draft, id_map_df, as_of)
    return companies_df.select("company_id", "folded_name", "surviving_id")


def _reassign_summary_rows(
    draft: Draft, id_map_df: DataFrame, as_of: datetime | None
) -> None:
    """Drop the summary rows of merged companies and recompute the corresponding rows for the surviving ones."""
    join_keys = list(DAILY_STATS.unique)
    remapped_df = (
        draft.read(DAILY_STATS)
        .join(id_map_df, "company_id")
        .withColumn("company_id", F.col("surviving_id"))
    )
    days = collect_distinct_days(remapped_df, "arrival_date")
    if days:
        draft.replace_parts(
            DAILY_STATS,
            draft.read(DAILY_STATS, days).join(id_map_df, "company_id", "left_anti"),
            days,
        )
        write_totals(
            draft,
            daily_totals(draft.read(TRIPS, days)).join(
                remapped_df, join_keys, "left_semi"
            ),
            days,
            as_of,
        )
