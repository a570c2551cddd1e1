"""Replay tables through the streaming jobs, restarting the query between deliveries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coachyard.operators.frames import split_by_range
from coachyard.operators.star import with_names
from coachyard.plans.context import (
    AS_OF,
    create_empty_warehouse,
    open_tables,
    read,
    clone_warehouse,
)
from coachyard.schema import (
    ARRIVAL_FILES,
    ARRIVALS,
    DAILY_STATS,
    FEED_FIELDS,
    TERMINALS,
    TRACED_TRIPS,
    TRIPS,
    Table,
)
from coachyard.session import overridden
from coachyard.sources.archive import unpack_files, unpacked_file_id
from coachyard.sources.files import listing_settings
from coachyard.sources.scratch import scratch_path
from coachyard.sources.warehouse import Warehouse
from coachyard.streaming import feed, trips
from coachyard.streaming.inbox import replay
from coachyard.streaming.runner import StreamTarget

DELIVERIES = 3

_DELIVERY_ORDER = {ARRIVALS: "received_at", TRIPS: "trip_id"}


def stream_load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV files from a landing directory and return the loaded trips with dimension names."""
    warehouse = create_empty_warehouse(spark)
    landing_dir = scratch_path(spark, "inbox")
    for delivery in split_by_range(
        read(spark, folder, ARRIVAL_FILES), F.col("received_at"), DELIVERIES
    ):
        unpack_files(delivery, landing_dir)
        with overridden(spark, listing_settings(spark)):
            feed.load_files(landing_dir, StreamTarget(warehouse)).awaitTermination()
    tables = warehouse.draft()
    return with_names(tables.read(TRACED_TRIPS), tables).select(
        "trip_id", unpacked_file_id("source"), *FEED_FIELDS
    )


def stream_daily_stats(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream trips into the stored daily summary and return the full table."""
    warehouse = clone_warehouse(spark, folder, copied=[DAILY_STATS])
    return _replay_and_read(
        warehouse, folder, TRIPS, partial(trips.daily_stats, as_of=as_of), DAILY_STATS
    )


def stream_terminal_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trips and aggregate traffic by terminal over a one-hour window sliding every 15 minutes."""
    job = partial(trips.terminal_load, terminals=read(spark, folder, TERMINALS))
    return _replay_and_read(
        create_empty_warehouse(spark), folder, TRIPS, job, trips.TERMINAL_LOAD
    )


def stream_arrival_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trips and sessionize closely spaced arrivals on each route."""
    return _replay_and_read(
        create_empty_warehouse(spark),
        folder,
        TRIPS,
        trips.arrival_waves,
        trips.ARRIVAL_WAVES,
    )


def stream_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed records into a live ranking of each terminal's companies."""
    return _replay_and_read(
        create_empty_warehouse(spark),
        folder,
        ARRIVALS,
        feed.market_share,
        feed.LIVE_MARKET_SHARE,
    )


def stream_route_peak_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed records into a live ranking of the 100 busiest routes."""
    return _replay_and_read(
        create_empty_warehouse(spark),
        folder,
        ARRIVALS,
        feed.route_peak_ranking,
        feed.LIVE_ROUTE_RANKING,
    )


def stream_dedup_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed records and deduplicate arrivals."""
    return _replay_and_read(
        create_empty_warehouse(spark),
        folder,
        ARRIVALS,
        feed.distinct_arrivals,
        feed.DISTINCT_ARRIVALS,
    )


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed records and emit an alert for each record more than a day late."""
    return _replay_and_read(
        create_empty_warehouse(spark),
        folder,
        ARRIVALS,
        feed.late_arrivals,
        feed.LATE_ARRIVALS,
    )


def stream_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed records and report names missing from the dimension tables."""
    job = partial(feed.unknown_members, dimensions=open_tables(spark, folder))
    return _replay_and_read(
        create_empty_warehouse(spark), folder, ARRIVALS, job, feed.UNKNOWN_MEMBERS
    )


def _replay_and_read(
    warehouse: Warehouse,
    folder: str,
    source: Table,
    job: Callable[..., StreamingQuery],
    result: Table,
) -> DataFrame:
    source_df = read(warehouse.spark, folder, source)
    # Every micro-batch commits all state partitions, so use only one partition per cluster core.
    target = StreamTarget(
        warehouse, state_partitions=warehouse.spark.sparkContext.defaultParallelism
    )
    replay(source_df, _DELIVERY_ORDER[source], partial(job, target=target), DELIVERIES)
    return warehouse.read(result)
