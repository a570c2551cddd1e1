"""Streaming jobs over the raw feed. Late records are never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coachyard.functions.numbers import traffic_aggregates
from coachyard.functions.times import ntz_epoch_seconds, whole_minutes
from coachyard.jobs.load import FILES_PER_BATCH, unseen_paths, write_records
from coachyard.operators.frames import collect_distinct_days
from coachyard.operators.members import explode_members, stored_members
from coachyard.operators.parsing import usable_records
from coachyard.operators.timeline import with_preceding_max
from coachyard.operators.upsert import upsert
from coachyard.reports.market import rank_companies
from coachyard.reports.routes import BUSIEST_ROUTES, passengers_by_band, rank_routes
from coachyard.schema import FEED_FIELDS, FLAT_DIMENSIONS, TRIPS, Table
from coachyard.sources.csv_feed import read_records
from coachyard.sources.scratch import materialize
from coachyard.sources.tables import TableSource
from coachyard.sources.warehouse import Draft
from coachyard.streaming.inbox import watch_paths
from coachyard.streaming.runner import StreamTarget

LIVE_MARKET_SHARE = Table(
    "live_market_share",
    {
        "terminal_name": "string",
        "company_rank": "int",
        "company_name": "string",
        "total_trips": "bigint",
        "total_passengers": "bigint",
        "market_share_pct": "double",
    },
    bucket_of=("terminal_name",),
)
ROUTE_TOTALS = Table(
    "live_route_totals",
    {
        "origin_city": "string",
        "terminal_name": "string",
        "total_passengers": "bigint",
        "peak_passengers": "bigint",
    },
    bucket_of=("origin_city", "terminal_name"),
)
LIVE_ROUTE_RANKING = Table(
    "live_route_ranking",
    {
        "route_rank": "int",
        "origin_city": "string",
        "terminal_name": "string",
        "total_passengers": "bigint",
        "peak_passengers": "bigint",
        "offpeak_passengers": "bigint",
        "peak_minus_offpeak": "bigint",
    },
)
DISTINCT_ARRIVALS = Table(
    "distinct_arrivals",
    {field: TRIPS.columns.get(field, "string") for field in FEED_FIELDS},
    day_of="arrived_at",
)
UNKNOWN_MEMBERS = Table(
    "unknown_members",
    {
        "dimension": "string",
        "name": "string",
        "row_count": "bigint",
        "first_received_at": "timestamp_ntz",
        "last_received_at": "timestamp_ntz",
    },
    bucket_of=("dimension", "name"),
)
LATE_ARRIVALS = Table(
    "late_arrivals",
    {
        "file_id": "bigint",
        "line_no": "int",
        "terminal_name": "string",
        "arrived_at": "timestamp_ntz",
        "newest_known": "timestamp_ntz",
        "minutes_behind": "bigint",
    },
)
# Two watermarks per terminal: the maximum `arrived_at` as of its latest delivery, and just before that delivery.
TERMINAL_WATERMARKS = Table(
    "terminal_clocks",
    {
        "terminal_name": "string",
        "received_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
    },
)


def load_files(
    input_dir: str, target: StreamTarget, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Ingest CSV files landing under `input_dir` that are not in the ledger. Rejections do not stop the stream.

    The stream contains only paths, at most `files_per_batch` per micro-batch, so each batch is read like a
    regular load, with large files split across tasks. Files must appear atomically, e.g. via a rename.
    """

    def load_batch(draft: Draft, files: DataFrame) -> None:
        for paths in unseen_paths(draft, files, files_per_batch):
            write_records(draft, read_records(draft.spark, paths))

    return target.start(
        watch_paths(target.warehouse.spark, input_dir, files_per_batch),
        TRIPS,
        load_batch,
    )


def market_share(arrivals: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain company ranks and market shares over all usable records in `LIVE_MARKET_SHARE`.

    Each micro-batch contains only updated totals, and only the buckets of the affected terminals are re-ranked.
    """
    key = ["terminal_name", "company_name"]

    def write_batch(draft: Draft, updates: DataFrame) -> None:
        buckets = _collect_buckets(updates, LIVE_MARKET_SHARE)
        totals = _upsert_changes(draft.read(LIVE_MARKET_SHARE, buckets), updates, key)
        draft.replace_parts(LIVE_MARKET_SHARE, rank_companies(totals), buckets)

    return target.start(
        usable_records(arrivals).groupBy(key).agg(*traffic_aggregates()),
        LIVE_MARKET_SHARE,
        write_batch,
        "update",
    )


def route_peak_ranking(
    arrivals: DataFrame, target: StreamTarget, limit: int = BUSIEST_ROUTES
) -> StreamingQuery:
    """Maintain the busiest routes over all usable records in `LIVE_ROUTE_RANKING`.

    Each micro-batch upserts its updated totals into `ROUTE_TOTALS` and ranks them against the current top routes only.
    An unchanged route can move up only if negative counts reduce a top route's total; all routes are then re-ranked.
    """
    key = list(ROUTE_TOTALS.bucket_of)

    def write_batch(draft: Draft, updates: DataFrame) -> None:
        buckets = _collect_buckets(updates, ROUTE_TOTALS)
        draft.replace_parts(
            ROUTE_TOTALS,
            _upsert_changes(draft.read(ROUTE_TOTALS, buckets), updates, key),
            buckets,
        )
        ranking = draft.read(LIVE_ROUTE_RANKING)
        decreased = ranking.join(updates, key).filter(
            updates["total_passengers"] < ranking["total_passengers"]
        )
        candidates = (
            _upsert_changes(ranking, updates, key)
            if decreased.isEmpty()
            else draft.read(ROUTE_TOTALS)
        )
        draft.replace(LIVE_ROUTE_RANKING, rank_routes(candidates, limit))

    totals = usable_records(arrivals).groupBy(key).agg(*passengers_by_band())
    return target.start(totals, LIVE_ROUTE_RANKING, write_batch, "update")


def distinct_arrivals(arrivals: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append usable arrivals to `DISTINCT_ARRIVALS`, deduplicated on all eight feed fields.

    The table itself serves as state: duplicates share an arrival date, so a batch is checked only against its own
    dates. Streaming `dropDuplicates` would store the data again and shuffle all duplicates of a record to one task.
    """
    dedup_key = list(FEED_FIELDS)

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        deduplicated = batch.distinct()
        existing = draft.read(
            DISTINCT_ARRIVALS, collect_distinct_days(batch, "arrived_at")
        )
        # Semi-join first so Spark can broadcast a small batch and avoid shuffling the stored partitions.
        existing = existing.join(deduplicated, dedup_key, "left_semi")
        draft.append(
            DISTINCT_ARRIVALS, deduplicated.join(existing, dedup_key, "left_anti")
        )

    return target.start(
        usable_records(arrivals).select(*dedup_key), DISTINCT_ARRIVALS, write_batch
    )


def unknown_members(
    arrivals: DataFrame, dimensions: TableSource, target: StreamTarget
) -> StreamingQuery:
    """Track valid names from the feed that are missing from the flat dimensions in `UNKNOWN_MEMBERS`.

    All names are aggregated before joining to the dimensions, so frequent names cannot skew the join.
    A name is removed from the table once it has been loaded into its dimension.
    """
    member_stats = (
        explode_members(arrivals, FLAT_DIMENSIONS)
        .groupBy("dimension", "name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def write_batch(draft: Draft, updates: DataFrame) -> None:
        key = list(UNKNOWN_MEMBERS.bucket_of)
        known = stored_members(dimensions, FLAT_DIMENSIONS)
        unknown = materialize(updates.join(known, key, "left_anti"))
        resolved = materialize(
            draft.read(UNKNOWN_MEMBERS).select(key).join(known, key, "left_semi")
        )
        buckets = _collect_buckets(unknown.select(key).union(resolved), UNKNOWN_MEMBERS)
        unresolved = draft.read(UNKNOWN_MEMBERS, buckets).join(
            resolved, key, "left_anti"
        )
        draft.replace_parts(
            UNKNOWN_MEMBERS, _upsert_changes(unresolved, unknown, key), buckets
        )

    return target.start(member_stats, UNKNOWN_MEMBERS, write_batch, "update")


def late_arrivals(
    arrivals: DataFrame, target: StreamTarget, allowed_minutes: int = 1440
) -> StreamingQuery:
    """Append usable records more than `allowed_minutes` behind their terminal's watermark to `LATE_ARRIVALS`.

    The watermark is the terminal's maximum `arrived_at` over earlier deliveries. Input must be in `received_at`
    order. Records with the same `received_at` do not affect each other, even when split across micro-batches.
    """
    delivery_key = ["terminal_name", "received_at"]

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        event_times = batch.select(*TERMINAL_WATERMARKS.columns).union(
            draft.read(TERMINAL_WATERMARKS)
        )
        max_event_times = event_times.groupBy(*delivery_key).agg(
            F.max("arrived_at").alias("newest")
        )
        deliveries = materialize(
            with_preceding_max(max_event_times, *delivery_key, "newest")
        )
        lateness = whole_minutes(
            ntz_epoch_seconds("newest_known") - ntz_epoch_seconds("arrived_at")
        )
        joined = batch.join(
            deliveries.withColumnRenamed("earlier_maximum", "newest_known"),
            delivery_key,
        )
        draft.append(
            LATE_ARRIVALS,
            joined.withColumn("minutes_behind", lateness).filter(
                lateness > allowed_minutes
            ),
        )
        draft.replace(TERMINAL_WATERMARKS, _terminal_watermarks(deliveries))

    records = usable_records(arrivals).select(
        "file_id", "line_no", *TERMINAL_WATERMARKS.columns
    )
    return target.start(records, LATE_ARRIVALS, write_batch)


def _collect_buckets(df: DataFrame, table: Table) -> list[int]:
    return [
        bucket
        for (bucket,) in df.selectExpr(table.partitioning.value).distinct().collect()
    ]


def _upsert_changes(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    return upsert(existing.select(updates.columns), updates, key, updates.columns).drop(
        "outcome"
    )


def _terminal_watermarks(deliveries: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(column).alias(column)
        for column in ("received_at", "newest", "earlier_maximum")
    )
    stack_args = (
        "received_at, newest, received_at - INTERVAL 1 MICROSECOND, earlier_maximum"
    )
    terminals = deliveries.groupBy("terminal_name").agg(*max_exprs)
    return terminals.selectExpr(
        "terminal_name", f"stack(2, {stack_args}) AS (received_at, arrived_at)"
    )
