"""Data quality reports for feed deliveries before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.feed import parse_field, null_if_missing
from coachyard.functions.names import fold_name
from coachyard.functions.times import arrival_date
from coachyard.operators.members import explode_members, stored_members
from coachyard.operators.parsing import usable_records
from coachyard.operators.spelling import EDIT_KEY, with_edit_keys
from coachyard.operators.star import with_ids, with_names
from coachyard.schema import FEED_FIELDS, FLAT_DIMENSIONS, TRIPS
from coachyard.sources.scratch import materialize
from coachyard.sources.tables import TableSource


def feed_profile(arrivals: DataFrame) -> DataFrame:
    """Profile each field: missing and malformed counts, plus cardinality, max length and mode of non-missing values.

    Values are counted first, so each distinct value is parsed only once.
    """
    value_counts = (
        arrivals.unpivot([], list(FEED_FIELDS), "field_name", "text")
        .groupBy("field_name", "text")
        .count()
    )
    # Add zero-count rows so that every field is reported, even for an empty delivery.
    placeholders = arrivals.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FEED_FIELDS))), F.lit(None), F.lit(0)
    )
    is_parseable = F.coalesce(
        *(
            F.when(
                F.expr(f"field_name = '{field}'"),
                F.isnotnull(parse_field(field, "text")),
            )
            for field in FEED_FIELDS
        )
    )
    return (
        value_counts.union(placeholders)
        .withColumns({"text": null_if_missing("text"), "parses": is_parseable})
        .groupBy("field_name")
        .agg(
            F.expr("sum(IF(text IS NULL, count, 0)) AS missing_rows"),
            F.expr("sum(IF(text IS NULL OR parses, 0, count)) AS malformed_rows"),
            F.expr("count(text) AS distinct_values"),
            F.expr("max(length(text)) AS max_length"),
            F.expr(
                "min(struct(-count AS lack, text)) FILTER (WHERE text IS NOT NULL) AS top"
            ),
        )
        .selectExpr("* EXCEPT (top)", "top.text AS top_value", "-top.lack AS top_rows")
    )


def feed_lateness(arrivals: DataFrame) -> DataFrame:
    """Summarize the ingestion delay of valid records in calendar days, by terminal and arrival date."""
    return (
        usable_records(arrivals)
        .withColumn("delay", F.datediff(F.to_date("received_at"), arrival_date()))
        .groupBy("terminal_name", arrival_date())
        .agg(
            F.expr("count_if(delay <= 0) AS same_day_rows"),
            F.expr("count_if(delay = 1) AS next_day_rows"),
            F.expr("count_if(delay >= 2) AS later_rows"),
            F.expr("sum(IF(delay >= 2, passengers, 0)) AS later_passengers"),
            F.expr("max(delay) AS max_delay_days"),
        )
    )


def feed_reconciliation(arrivals: DataFrame, tables: TableSource) -> DataFrame:
    """Reconcile valid feed records one-to-one with stored trips, returning match counts by day and terminal.

    Names are resolved to ids to reduce shuffle size. A record with an unknown name gets a null id and
    therefore matches no trip.
    """
    match_columns = [
        "terminal_name",
        *(column for column in TRIPS.columns if column != TRIPS.key),
    ]
    feed = with_ids(usable_records(arrivals), tables, how="left").selectExpr(
        *match_columns, "true AS is_feed"
    )
    stored = with_names(tables.read(TRIPS), tables).selectExpr(
        *match_columns, "false AS is_feed"
    )
    return (
        feed.union(stored)
        .groupBy(*match_columns)
        .agg(
            F.expr("count_if(is_feed) AS in_feed"),
            F.expr("count_if(NOT is_feed) AS in_store"),
        )
        .withColumn("pairs", F.least("in_feed", "in_store"))
        .groupBy(arrival_date(), "terminal_name")
        .agg(
            F.expr("sum(pairs) AS matched"),
            F.expr("sum(in_feed - pairs) AS feed_only"),
            F.expr("sum(in_store - pairs) AS stored_only"),
        )
    )


def resent_files(arrivals: DataFrame) -> DataFrame:
    """Find files with the same records as an earlier file, in any order. Loading them would duplicate trips.

    Each file is fingerprinted with two sums of record hashes, which avoids shuffling its records to one task.
    """
    values = [F.coalesce(null_if_missing(field), F.lit("")) for field in FEED_FIELDS]
    sums = [
        F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(28,0)")).alias(
            f"sum_{seed}"
        )
        for seed in (1, 2)
    ]
    files = materialize(
        arrivals.groupBy("file_id").agg(
            F.expr("min(received_at) AS sent"),
            F.expr("count(*) AS record_count"),
            *sums,
        )
    )
    fingerprint = ["record_count", "sum_1", "sum_2"]
    originals = files.groupBy(*fingerprint).agg(
        F.expr("min(struct(sent, file_id)).file_id AS original_file_id")
    )
    duplicates = files.join(materialize(originals), fingerprint).filter(
        "file_id != original_file_id"
    )
    return duplicates.select("file_id", "original_file_id", "record_count")


def suggest_member_names(arrivals: DataFrame, tables: TableSource) -> DataFrame:
    """Fuzzy-match unknown feed names to existing dimension members, before a load inserts them as new members.

    `likeness` is 'variant' if the names differ only in case, spacing or accents, and 'slip' if they also
    differ by one character. Variants take precedence, with ties broken by the oldest member (lowest id).
    """
    key = ["dimension", "name"]
    normalized_name = fold_name("name").alias("folded")
    stored = materialize(
        stored_members(tables, FLAT_DIMENSIONS).select(
            *key, "member_id", normalized_name
        )
    )
    name_counts = (
        explode_members(arrivals, FLAT_DIMENSIONS)
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
    )
    unknown = materialize(
        name_counts.join(stored, key, "left_anti").select("*", normalized_name)
    )

    def find_matches(
        names: DataFrame, members: DataFrame, on: list[str], edits: int
    ) -> DataFrame:
        oldest = members.groupBy("dimension", *on).agg(
            F.min("member_id").alias("member_id")
        )
        return names.join(oldest, ["dimension", *on]).selectExpr(
            *key, "row_count", f"{edits} AS slips", "member_id"
        )

    return (
        find_matches(unknown, stored, ["folded"], edits=0)
        .union(
            find_matches(
                with_edit_keys(unknown, "folded"),
                with_edit_keys(stored, "folded"),
                EDIT_KEY,
                edits=1,
            )
        )
        .groupBy(*key, "row_count")
        .agg(F.expr("min(struct(slips, member_id)) AS best"))
        .select(*key, "row_count", "best.*")
        .join(
            stored.withColumnRenamed("name", "suggested_name"),
            ["dimension", "member_id"],
        )
        .selectExpr(
            *key,
            "row_count",
            "member_id",
            "suggested_name",
            "IF(slips = 0, 'variant', 'slip') AS likeness",
        )
    )
