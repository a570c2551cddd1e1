"""Append or upsert typed, staged trips into the trips table while enforcing its constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.operators.constraints import find_duplicate_keys, with_violations
from coachyard.operators.frames import collect_distinct_days
from coachyard.operators.ranking import top_n_per_group
from coachyard.operators.upsert import upsert
from coachyard.schema import TRACED_TRIPS, TRIPS
from coachyard.sources.scratch import materialize
from coachyard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPDATABLE_COLUMNS = ("departed_at", "arrived_at", "passengers")

_SOURCE_EXPR = "concat('staged batch ', batch_id) AS source"


def append_batches(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Append each staged batch atomically, skipping batches with any constraint violation. Trip ids are preserved.

    An id is a duplicate if it already exists or is staged more than once across all batches, so batch order is
    irrelevant. Returns `row_count`, `violating_rows` and `appended_rows` (read back from the table) per `batch_id`.
    """
    with warehouse.changing() as draft:
        staged_ids_df = staged_df.select("trip_id")
        existing_ids_df = (
            draft.read(TRIPS)
            .join(staged_ids_df.distinct(), "trip_id", "left_semi")
            .select("trip_id")
        )
        duplicate_ids_df = materialize(
            find_duplicate_keys(staged_ids_df.union(existing_ids_df), ["trip_id"])
        )
        batch_stats_df = materialize(
            with_violations(staged_df, TRIPS, draft)
            .join(duplicate_ids_df, "trip_id", "left")
            .groupBy("batch_id")
            .agg(
                F.count("*").alias("row_count"),
                F.expr("count_if(is_invalid OR count > 1) AS violating_rows"),
            )
        )
        accepted_df = staged_df.join(
            batch_stats_df.filter("violating_rows = 0"), "batch_id", "left_semi"
        )
        write_result = draft.append(TRACED_TRIPS, _with_lineage_columns(accepted_df))
    log.info("Appended %d staged trips", write_result.count)
    return (
        batch_stats_df.selectExpr("*", _SOURCE_EXPR)
        .join(write_result.read().groupBy("source").count(), "source", "left")
        .selectExpr(*batch_stats_df.columns, "coalesce(count, 0) AS appended_rows")
    )


def upsert_trips(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Upsert staged trips by id, updating the timestamps and passenger counts of existing trips.

    Rows that violate a constraint go to `rejected_trips`, which is overwritten on each run. Valid rows are
    deduplicated to the latest staged row per id. Only each trip's old and new date partitions are rewritten.
    Returns the upserted trips as stored, each with its `outcome`.
    """
    with warehouse.changing() as draft:
        checked_df = materialize(with_violations(staged_df, TRIPS, draft))
        rejected_result = draft.save(
            "rejected_trips", checked_df.filter("is_invalid").drop("is_invalid")
        )
        valid_df = checked_df.filter("NOT is_invalid")
        latest_first = [
            F.desc(column) for column in ("staged_at", "batch_id", *TRIPS.columns)
        ]
        latest_df = materialize(
            _with_lineage_columns(
                top_n_per_group(valid_df, ["trip_id"], latest_first, 1)
            )
        )

        # Scan two columns to find the affected partitions, then read full rows from only those and join them once.
        matched_df = (
            draft.read(TRIPS)
            .select("trip_id", "arrived_at")
            .join(latest_df, "trip_id", "left_semi")
        )
        matched_df = materialize(matched_df)
        days = collect_distinct_days(
            matched_df.union(latest_df.select(matched_df.columns)), "arrived_at"
        )
        merged_df = upsert(
            draft.read(TRACED_TRIPS, days), latest_df, ["trip_id"], UPDATABLE_COLUMNS
        )
        write_result = draft.replace_parts(TRACED_TRIPS, merged_df, days)
    log.info(
        "Merged staged trips into %d days and rejected %d rows",
        len(days),
        rejected_result.count,
    )
    outcomes_df = latest_df.select("trip_id").join(matched_df, "trip_id", "left")
    outcomes_df = outcomes_df.selectExpr(
        "trip_id", "IF(arrived_at IS NULL, 'inserted', 'updated') AS outcome"
    )
    return (
        write_result.read()
        .select(*TRIPS.columns)
        .join(materialize(outcomes_df), "trip_id")
    )


def _with_lineage_columns(staged_df: DataFrame) -> DataFrame:
    return staged_df.selectExpr(
        *TRIPS.columns, _SOURCE_EXPR, "CAST(NULL AS BIGINT) AS source_line"
    )
