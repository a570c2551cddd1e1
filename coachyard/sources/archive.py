"""Extract CSV files from an archive table of `file_id` and `content` rows."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coachyard.sources.files import Location


def unpack_files(archive: DataFrame, output_dir: str) -> None:
    """Write each archived file under `output_dir`, with `file_id=<id>` in its path and a trailing newline.

    The directory must be accessible from every executor. On a mounted filesystem, tasks write directly: without
    its native library, Hadoop forks a process per file, checksum and subdirectory, which dominates the write time.
    """
    files = archive.select("file_id", "content").hint("rebalance", "file_id")
    target = Location(archive.sparkSession, output_dir)
    if target.uri.startswith("file:"):
        target.create_folder()
        _write_to_mounted_folder(files, target.uri.removeprefix("file:"))
    else:
        files.write.mode("append").partitionBy("file_id").text(output_dir)


def unpacked_file_id(uri_column: str) -> Column:
    """Extract the archive's `file_id` from the URI of a file written by `unpack_files`."""
    return (
        F.regexp_extract(uri_column, r"/file_id=(-?\d+)[^=]*$", 1)
        .cast("bigint")
        .alias("file_id")
    )


def _write_to_mounted_folder(files: DataFrame, output_dir: str) -> None:
    """Write each file atomically via a hidden temp file. Names are stable across task retries but unique per call."""
    write_id = uuid4().hex[:16]

    def write_partition(rows: Iterable[Row]) -> None:
        temp_path = Path(output_dir, f".{uuid4().hex}")
        for file_id, parts in groupby(rows, itemgetter(0)):
            with temp_path.open("xb") as file:
                file.writelines((content or b"") + b"\n" for _, content in parts)
            temp_path.replace(Path(output_dir, f"file_id={file_id}.{write_id}.csv"))

    files.sortWithinPartitions("file_id").select(
        "file_id", F.col("content").cast("binary")
    ).foreachPartition(write_partition)
