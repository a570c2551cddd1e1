"""Tests for reading CSV feed files. All data, including malformed input, is synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from coachyard.operators.parsing import file_verdicts, parse_records
from coachyard.schema import FEED_FIELDS
from coachyard.session import overridden
from coachyard.sources import csv_feed, csv_pieces
from coachyard.sources.archive import unpack_files, unpacked_file_id
from coachyard.sources.csv_feed import read_records, split_records, unreadable_files
from coachyard.sources.files import load_paths
from tests.awkward_tables import csv_text
from tests.example import HEADER, make_csv_line
from tests.support import (
    create_df,
    sort_nulls_first,
    rows,
    collect_sorted_rows,
    write_csv_files,
)

FIELD_FRAGMENTS = [
    "a",
    "Ñ",
    "🚌",
    " ",
    ";",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    '"\n',
    ';"',
    "\\",
    "$1",
]


def generate_random_records(rng, count):
    return [
        ["".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(5))) for _ in FEED_FIELDS]
        for _ in range(count)
    ]


def collect_records_by_file(records_df):
    records = rows(
        records_df.filter("line_no IS NOT NULL"), "file_id", "line_no", *FEED_FIELDS
    )
    return sort_nulls_first((Path(uri).stem, *rest) for uri, *rest in records)


def split(spark, content):
    records_df = split_records(
        create_df(spark, "file_id bigint, content string", [(1, content)])
    )
    return collect_sorted_rows(
        records_df, "line_no", "terminal_name", "company_name", "passengers"
    )


@pytest.mark.parametrize("lines_per_piece", [1000, 1, 7])
def test_records_round_trip_regardless_of_split_size(spark, tmp_path, lines_per_piece):
    rng = Random(lines_per_piece)
    files = {
        f"file{index}": generate_random_records(rng, count)
        for index, count in enumerate([0, 1, 3, 20, 40, 60])
    }
    input_dir = write_csv_files(
        tmp_path, **{name: csv_text(rng, records) for name, records in files.items()}
    )

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        result = collect_records_by_file(
            read_records(spark, input_dir, lines_per_piece)
        )

    expected = [
        (name, line_no, *fields)
        for name, records in files.items()
        for line_no, fields in enumerate(records, 1)
    ]
    assert result == expected


def test_short_records_are_padded_and_extra_fields_ignored(spark):
    content = f'{HEADER}Norte\n"NA";"";;;;;;7;surplus\n'
    assert split(spark, content) == [(1, "Norte", None, None), (2, "NA", "", "7")]


def test_stray_quote_does_not_affect_subsequent_records(spark):
    content = HEADER + make_csv_line(company='Bus 20"') + make_csv_line(company="Beta")
    assert split(spark, content) == [
        (1, "Norte", 'Bus 20"', "7"),
        (2, "Norte", "Beta", "7"),
    ]


@pytest.mark.parametrize("lines_per_piece", [1, 3])
def test_split_read_matches_whole_file_read_with_stray_quotes(
    spark, tmp_path, lines_per_piece
):
    rng = Random(lines_per_piece)
    headers = [
        HEADER,
        '"an\nextra\ncolumn";' + HEADER,
        "\n\n" + HEADER.strip() + ';"open\n',
    ]
    files = {
        f"file{size}": rng.choice(headers)
        + "".join(rng.choices(FIELD_FRAGMENTS, k=size))
        for size in range(120)
    }
    expected_df = split_records(
        create_df(spark, "file_id string, content string", files.items())
    )
    assert collect_records_by_file(
        read_records(spark, write_csv_files(tmp_path, **files), lines_per_piece)
    ) == collect_records_by_file(expected_df)


def test_unclosed_quote_does_not_prevent_splitting_large_file(
    spark, tmp_path, monkeypatch
):
    content = (
        HEADER + make_csv_line(company='"Alfa') + make_csv_line(company="Beta") * 20_000
    )
    input_dir = write_csv_files(tmp_path, long=content)
    records = collect_sorted_rows(
        read_records(spark, input_dir, 500), "line_no", "company_name"
    )
    assert records == [
        (1, '"Alfa'),
        *((line_no, "Beta") for line_no in range(2, 20_002)),
    ]

    monkeypatch.setattr(
        csv_feed, "_split", lambda splits_df: splits_df.selectExpr("length(content)")
    )
    assert (
        max(size for (size,) in rows(read_records(spark, input_dir, 500)))
        < len(content) / 30
    )


def test_quoted_field_over_carryover_limit_rejects_only_its_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "MOST_CARRIED_CHARS", 1000)
    malformed_csv = (
        HEADER
        + make_csv_line(company='"Alfa')
        + make_csv_line() * 100
        + make_csv_line(company='Bus 20"')
    )
    records_df = read_records(
        spark,
        write_csv_files(
            tmp_path, good=HEADER + make_csv_line() * 100, runaway=malformed_csv
        ),
        10,
    )
    file_statuses = collect_sorted_rows(
        file_verdicts(parse_records(records_df)), "status", "record_count"
    )
    assert file_statuses == [("bad_quoting", None), ("sound", 100)]


def test_very_long_quoted_field_is_not_truncated(spark):
    text = 'a;"b"\n' * 50_000
    escaped = text.replace('"', '""')
    assert split(spark, HEADER + make_csv_line(company=f'"{escaped}"')) == [
        (1, "Norte", text, "7")
    ]


@pytest.mark.parametrize("lines_per_piece", [1000, 1])
def test_files_with_invalid_headers_are_reported_and_yield_no_records(
    spark, tmp_path, lines_per_piece
):
    contents = {
        "good": HEADER + make_csv_line(),
        "blank": "\n",
        "renamed": HEADER.upper() + make_csv_line(),
        "bare": make_csv_line(),
    }
    contents |= {"nothing": "", "mark": "\N{BYTE ORDER MARK}"}
    records_df = read_records(
        spark, write_csv_files(tmp_path, **contents), lines_per_piece
    )

    errors = {
        Path(uri).stem: error for uri, error in rows(unreadable_files(records_df))
    }
    assert errors == dict.fromkeys(
        ["bare", "blank", "renamed", "nothing", "mark"], "bad_header"
    )
    assert [name for name, *_ in collect_records_by_file(records_df)] == ["good"]


@pytest.mark.parametrize("lines_per_piece", [1000, 1])
def test_one_line_with_invalid_encoding_rejects_entire_file(
    spark, tmp_path, lines_per_piece
):
    (tmp_path / "old.csv").write_bytes(
        (HEADER + make_csv_line() * 5 + make_csv_line(company="Rápido")).encode(
            "latin-1"
        )
    )
    records_df = read_records(spark, str(tmp_path), lines_per_piece)
    assert rows(file_verdicts(parse_records(records_df)), "status", "record_count") == [
        ("bad_encoding", None)
    ]


def test_reads_mixed_gzipped_and_uncompressed_files(spark, tmp_path):
    content = HEADER + make_csv_line(company='"Dos\nlíneas"') + make_csv_line()
    (tmp_path / "packed.gz").write_bytes(gzip.compress(content.encode()))
    records = collect_records_by_file(
        read_records(spark, write_csv_files(tmp_path, plain=content))
    )
    assert [name for name, *_ in records] == ["packed", "packed", "plain", "plain"]
    assert [row[1:] for row in records[:2]] == [row[1:] for row in records[2:]]


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_unpacked_records_match_archive_across_file_systems(spark, tmp_path, scheme):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./inbox", tmp_path.as_uri()
    )
    output_dir = {"file": f"{tmp_path}/día 1", "viewfs": "viewfs://tests/inbox/day"}[
        scheme
    ]
    files = [(-1, HEADER + make_csv_line().strip()), (0, ""), (2**40, HEADER)]
    archive_df = create_df(spark, "file_id bigint, content string", files)

    unpack_files(archive_df, output_dir)

    unpacked_df = read_records(spark, output_dir).withColumn(
        "file_id", unpacked_file_id("file_id")
    )
    assert collect_sorted_rows(unpacked_df) == collect_sorted_rows(
        split_records(archive_df)
    )


def test_unpacking_to_mounted_directory_writes_each_file_once_despite_task_retries(
    spark, tmp_path, monkeypatch
):
    archive_df = spark.sql(
        "SELECT id AS file_id, string(bytes) AS content "
        "FROM VALUES (1, X'61'), (2, X'E1'), (1, X'61'), (3, NULL) AS files(id, bytes)"
    )
    foreach_partition = type(archive_df).foreachPartition
    monkeypatch.setattr(
        type(archive_df),
        "foreachPartition",
        lambda *args: (foreach_partition(*args), foreach_partition(*args)),
    )
    expected = [
        ("file_id=1", b"a\na\n"),
        ("file_id=2", b"\xe1\n"),
        ("file_id=3", b"\n"),
    ]

    for num_runs in (1, 2):
        unpack_files(archive_df, str(tmp_path))
        entries = [
            (entry.name.partition(".")[0], entry.read_bytes())
            for entry in tmp_path.iterdir()
        ]
        assert sorted(entries) == sorted(expected * num_runs)


def test_small_files_share_tasks(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, **{f"file{index}": HEADER + make_csv_line() for index in range(300)}
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", input_dir)
    try:
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
            assert read_records(spark, input_dir).count() == 300
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(input_dir)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < 30
    )


def test_single_chunk_file_skips_cross_chunk_quote_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        csv_pieces.csv_text,
        "ends_in_quotes",
        lambda _: F.raise_error("searched").cast("boolean"),
    )
    input_dir = write_csv_files(
        tmp_path,
        short=HEADER
        + make_csv_line(company='"Dos\nlíneas"')
        + make_csv_line(company='"Alfa'),
    )
    assert collect_sorted_rows(
        read_records(spark, input_dir), "line_no", "company_name"
    ) == [(1, "Dos\nlíneas"), (2, '"Alfa')]


def test_single_chunk_files_skip_chunk_position_calculation(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    files = {
        f"short{index:02}": generate_random_records(rng, index % 3)
        for index in range(20)
    }
    files["long"] = generate_random_records(rng, 1500)
    input_dir = write_csv_files(
        tmp_path, **{name: csv_text(rng, records) for name, records in files.items()}
    )
    files_with_positions = set()
    compute_positions = csv_pieces._places

    def compute_positions_spy(chunks_df):
        files_with_positions.update(
            Path(uri).stem for (uri,) in rows(chunks_df, "file_id")
        )
        return compute_positions(chunks_df)

    monkeypatch.setattr(csv_pieces, "_places", compute_positions_spy)
    result = collect_records_by_file(read_records(spark, input_dir, 1000))

    assert result == [
        (name, line_no, *fields)
        for name in sorted(files)
        for line_no, fields in enumerate(files[name], 1)
    ]
    # Positions are also computed for a short file that touches the boundary of a batch of lines.
    assert "long" in files_with_positions
    assert len(files_with_positions) <= 3


def test_load_paths_sends_all_paths_in_one_jvm_call(spark, tmp_path, monkeypatch):
    write_csv_files(tmp_path, **{f"día [{index}], 50%": HEADER for index in range(300)})
    client = spark.sparkContext._gateway._gateway_client
    sent_commands = []
    send_command = client.send_command

    def send_command_spy(command, *args, **kwargs):
        sent_commands.append(command)
        return send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    lines_df = load_paths(
        spark, spark.read.format("text"), [str(path) for path in tmp_path.iterdir()]
    )

    assert sum(str(tmp_path) in command for command in sent_commands) == 1
    assert lines_df.count() == 300


def test_paths_are_not_interpreted_as_globs(spark, tmp_path):
    input_dir = tmp_path / "week [52] {a,b}"
    write_csv_files(input_dir / "north", **{"50% más": HEADER + make_csv_line()})
    assert read_records(spark, str(input_dir)).count() == 1


def test_missing_path_raises_and_empty_directory_returns_no_records(spark, tmp_path):
    assert read_records(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path / "absent"))
