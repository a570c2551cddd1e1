"""Test the streaming jobs across micro-batches, stops and restarts. The corrupt file is synthetic test data."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from coachyard.schema import ARRIVALS, TERMINALS, TRIPS
from coachyard.sources.warehouse import Draft
from coachyard.streaming import feed, trips
from coachyard.streaming.inbox import watch_paths, watch_table
from coachyard.streaming.runner import StreamTarget
from tests.example import AS_OF, HEADER, make_csv_line
from tests.support import (
    create_arrow_table,
    fail,
    create_df,
    rows,
    collect_sorted_rows,
    make_trip,
    write_csv_files,
)


@pytest.fixture
def target(warehouse):
    return StreamTarget(warehouse, state_partitions=2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to the source directory and returns a stream of that directory."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def write_input_file(table, *values):
        pq.write_table(
            create_arrow_table(table.ddl, values),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return watch_table(spark, str(source_dir), table)

    return write_input_file


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, monkeypatch):
    """Return a function that runs a job and fails its next micro-batch just before or just after it is published."""
    original_publish = Draft.publish

    def publish_and_fail(draft):
        original_publish(draft)
        fail()

    def run_with_failure(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="broken on purpose"
        ):
            patch.setattr(
                Draft,
                "publish",
                fail if request.param == "before publishing" else publish_and_fail,
            )
            start_query().awaitTermination()

    return run_with_failure


def make_arrival_record(
    line_no,
    company="Alfa",
    arrived="25/12/2024 12:00",
    passengers="7",
    received=AS_OF,
    terminal="Norte",
):
    return (
        1,
        line_no,
        received,
        terminal,
        company,
        "Oriente",
        "Rionegro",
        "Bus",
        "1/12/2024 0:00",
        arrived,
        passengers,
    )


def test_stream_resumes_after_processed_files_are_archived(target, tmp_path):
    source_dir = write_csv_files(
        tmp_path / "in", first=HEADER + make_csv_line(passengers="1")
    )
    feed.load_files(source_dir, target).awaitTermination()
    Path(source_dir, "first.csv").unlink()
    write_csv_files(Path(source_dir), second=HEADER + make_csv_line(passengers="2"))
    feed.load_files(source_dir, target).awaitTermination()
    assert collect_sorted_rows(target.warehouse.read(TRIPS), "passengers") == [
        (1,),
        (2,),
    ]


def test_watch_paths_uses_at_most_one_partition_per_core(spark, tmp_path):
    source_dir = write_csv_files(
        tmp_path / "in", **{f"file{i}": HEADER for i in range(600)}
    )
    partition_ids = []

    def record_partition_ids(batch_df, _batch_id):
        partition_ids.extend(rows(batch_df.selectExpr("spark_partition_id()")))

    writer = (
        watch_paths(spark, source_dir, 1000)
        .writeStream.foreachBatch(record_partition_ids)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert len(partition_ids) == 600
    assert len(set(partition_ids)) <= spark.sparkContext.defaultParallelism


def test_deduplicates_arrivals_across_a_crash(target, deliver, crash):
    feed.distinct_arrivals(
        deliver(ARRIVALS, make_arrival_record(1), make_arrival_record(2)), target
    ).awaitTermination()
    crash(
        lambda: feed.distinct_arrivals(
            deliver(ARRIVALS, make_arrival_record(3, "alfa")), target
        )
    )
    duplicates_df = deliver(
        ARRIVALS,
        make_arrival_record(4, passengers="7.0"),
        make_arrival_record(5, "alfa", arrived="25/12/2024 12:0"),
    )
    feed.distinct_arrivals(duplicates_df, target).awaitTermination()

    assert collect_sorted_rows(
        target.warehouse.read(feed.DISTINCT_ARRIVALS), "company_name"
    ) == [("Alfa",), ("alfa",)]


def test_deduplicates_small_batch_against_large_table(target, deliver):
    records = [
        make_arrival_record(line_no, f"Company {line_no}") for line_no in range(5000)
    ]
    feed.distinct_arrivals(deliver(ARRIVALS, *records), target).awaitTermination()
    feed.distinct_arrivals(
        deliver(ARRIVALS, records[7], make_arrival_record(0, "Nueva")), target
    ).awaitTermination()
    assert target.warehouse.read(feed.DISTINCT_ARRIVALS).count() == len(records) + 1


@pytest.mark.parametrize(
    ("job", "table", "total", "keys_per_record"),
    [
        (feed.market_share, feed.LIVE_MARKET_SHARE, "total_trips", 1),
        (feed.route_peak_ranking, feed.ROUTE_TOTALS, "total_passengers", 1),
        (feed.unknown_members, feed.UNKNOWN_MEMBERS, "row_count", 4),
    ],
    ids=["shares", "routes", "names"],
)
def test_batch_updates_only_affected_keys_exactly_once_across_a_crash(
    target, deliver, crash, job, table, total, keys_per_record
):
    def start_query(*terminal_numbers):
        records = (
            make_arrival_record(number, passengers="1", terminal=f"Terminal {number}")
            for number in terminal_numbers
        )
        dimensions = [target.warehouse] if job is feed.unknown_members else []
        return job(deliver(ARRIVALS, *records), *dimensions, target)

    start_query(*range(12)).awaitTermination()
    initial_files = set(target.warehouse.read(table).inputFiles())
    crash(lambda: start_query(0))
    resumed_query = start_query(0)
    resumed_query.awaitTermination()

    result_df = target.warehouse.read(table)
    assert sum(count for (count,) in rows(result_df, total)) == 14 * keys_per_record
    assert (
        resumed_query.lastProgress.stateOperators[0].numRowsUpdated == keys_per_record
    )
    assert (
        len(initial_files - set(result_df.inputFiles()))
        <= keys_per_record
        < len(initial_files)
    )


def test_unchanged_route_reenters_ranking_when_top_route_total_decreases(
    target, deliver
):
    def update_ranking(*counts):
        records = (
            make_arrival_record(1, passengers=count, terminal=terminal)
            for terminal, count in counts
        )
        feed.route_peak_ranking(
            deliver(ARRIVALS, *records), target, limit=1
        ).awaitTermination()
        return rows(
            target.warehouse.read(feed.LIVE_ROUTE_RANKING),
            "terminal_name",
            "total_passengers",
        )

    assert update_ranking(("Norte", "10"), ("Sur", "8")) == [("Norte", 10)]
    assert update_ranking(("Sur", "3")) == [("Sur", 11)]
    assert update_ranking(("Sur", "-2")) == [("Norte", 10)]


def test_stream_restart_raises_when_checkpoint_is_missing(target, deliver, tmp_path):
    feed.distinct_arrivals(
        deliver(ARRIVALS, make_arrival_record(1)), target
    ).awaitTermination()
    shutil.rmtree(tmp_path / "warehouse" / "_streams")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        feed.distinct_arrivals(
            deliver(ARRIVALS, make_arrival_record(2, "Beta")), target
        )


def test_live_rankings_run_concurrently_and_update_after_each_batch(warehouse, deliver):
    target = StreamTarget(warehouse, every="100 milliseconds", state_partitions=2)
    stream_df = deliver(ARRIVALS, make_arrival_record(1, "Alfa", passengers="23"))
    queries = [
        feed.market_share(stream_df, target),
        feed.route_peak_ranking(stream_df, target),
    ]

    def get_latest_rankings():
        for query in queries:
            query.processAllAvailable()
        shares = collect_sorted_rows(
            warehouse.read(feed.LIVE_MARKET_SHARE),
            "company_rank",
            "company_name",
            "market_share_pct",
        )
        return shares, rows(
            warehouse.read(feed.LIVE_ROUTE_RANKING),
            "total_passengers",
            "peak_passengers",
        )

    try:
        assert get_latest_rankings() == ([(1, "Alfa", 100.0)], [(23, 0)])
        deliver(ARRIVALS, make_arrival_record(2, "Beta", "1/12/2024 6:00", "137"))
        assert get_latest_rankings() == (
            [(1, "Beta", 85.63), (2, "Alfa", 14.38)],
            [(160, 137)],
        )
    finally:
        for query in queries:
            query.stop()


def test_late_trip_updates_its_sliding_windows(spark, target, deliver):
    terminals_df = create_df(spark, TERMINALS.ddl, [(1, "Norte")])
    on_time_df = deliver(
        TRIPS,
        make_trip(1, "2024-12-01 00:00"),
        make_trip(2, "2024-12-31 12:00", terminal_id=99),
    )
    trips.terminal_load(on_time_df, terminals_df, target).awaitTermination()
    trips.terminal_load(
        deliver(TRIPS, make_trip(3, "2024-11-30 23:44")), terminals_df, target
    ).awaitTermination()

    windows = collect_sorted_rows(
        target.warehouse.read(trips.TERMINAL_LOAD), "window_start", "total_trips"
    )
    assert [(f"{start:%H:%M}", count) for start, count in windows] == [
        ("22:45", 1),
        ("23:00", 1),
        ("23:15", 2),
        ("23:30", 2),
        ("23:45", 1),
        ("00:00", 1),
    ]


def test_late_trip_merges_session_windows_spanning_multiple_days(target, deliver):
    long_session = [
        f"2024-12-0{day} {hour:02}:{minute}0"
        for day in (2, 3, 4)
        for hour in range(24)
        for minute in (0, 3)
    ]
    arrivals = ["2024-12-01 23:00", *long_session, "2024-12-20 12:00"]
    trips.arrival_waves(
        deliver(TRIPS, *(make_trip(0, arrived_at) for arrived_at in arrivals)), target
    ).awaitTermination()
    unaffected_files = target.warehouse.read(
        trips.ARRIVAL_WAVES, [date(2024, 12, 20)]
    ).inputFiles()
    assert target.warehouse.read(trips.ARRIVAL_WAVES).count() == 3

    trips.arrival_waves(
        deliver(TRIPS, make_trip(1, "2024-12-01 23:30")), target
    ).awaitTermination()

    sessions_df = target.warehouse.read(trips.ARRIVAL_WAVES)
    assert collect_sorted_rows(
        sessions_df, "first_arrival", "last_arrival", "total_trips"
    ) == [
        (
            datetime(2024, 12, 1, 23),
            datetime(2024, 12, 4, 23, 30),
            len(long_session) + 2,
        ),
        (datetime(2024, 12, 20, 12), datetime(2024, 12, 20, 12), 1),
    ]
    assert set(unaffected_files) < set(sessions_df.inputFiles())


def test_late_arrival_detection_does_not_compare_records_received_at_the_same_time(
    target, deliver
):
    dec_10, dec_20, dec_21 = (datetime(2024, 12, day) for day in (10, 20, 21))
    batches = [
        [
            make_arrival_record(1, arrived="10/12/2024 0:00", received=dec_10),
            make_arrival_record(2, arrived="20/12/2024 0:00", received=dec_20),
        ],
        [
            make_arrival_record(3, arrived="9/12/2024 0:00", received=dec_20),
            make_arrival_record(4, arrived="8/12/2024 23:59", received=dec_20),
        ],
        [make_arrival_record(5, arrived="18/12/2024 0:00", received=dec_21)],
    ]
    for batch in batches:
        feed.late_arrivals(deliver(ARRIVALS, *batch), target).awaitTermination()

    alerts_df = target.warehouse.read(feed.LATE_ARRIVALS)
    assert collect_sorted_rows(
        alerts_df, "line_no", "newest_known", "minutes_behind"
    ) == [(4, dec_10, 1441), (5, dec_20, 2880)]
