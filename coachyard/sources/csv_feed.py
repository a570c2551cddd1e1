"""Read the feed's CSV files, resolving columns from each file's own header.

Spark's CSV source applies one column order to all files, cannot number records, and reads a file with
quoted line breaks in a single task. Files are therefore read as text and parsed with built-in expressions.
Each file is first split on record boundaries, so that even a single huge input file is read in parallel
across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions import csv_text
from coachyard.schema import FEED_FIELDS, FEED_HEADERS, Table
from coachyard.sources.csv_pieces import LINES_PER_PIECE, split_into_pieces
from coachyard.sources.files import Location, listed_files, load_paths
from coachyard.sources.tables import empty_table


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    lines_per_piece: int = LINES_PER_PIECE,
) -> DataFrame:
    """Read plain or gzipped files, or a directory of them, and parse them as `split_records` does.

    `file_id` is the file's URI. A missing path raises an error, and hidden files are ignored. A file in which
    a quoted record spans megabytes of lines is flagged as 'bad_quoting'.
    """
    if not isinstance(paths, str) and not paths:
        return split_records(
            empty_table(
                spark, Table("files", {"file_id": "string", "content": "string"})
            )
        )
    lines = _scan(spark, paths)
    return _split(split_into_pieces(lines, listed_files(lines), lines_per_piece))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `file_id` of each file that `read_records` would read, without opening the files."""
    return listed_files(_scan(spark, path))


def require_delivery(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no delivery at {path}")


def split_records(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into `file_id`, `line_no`, `file_fault` and the eight feed fields as strings.

    `line_no` numbers a file's data records from 1. Fields are unquoted but otherwise unchanged; fields missing
    from a short record are null. `file_fault` is 'bad_encoding' for invalid UTF-8, 'bad_header' if the header
    is missing a field, and otherwise null. A file with an error or no records yields one row with a null
    `line_no`, so that it still appears in the output.
    """
    return _split(
        files.selectExpr(
            "file_id", "content", "0L AS records_before", "false AS runs_away"
        )
    )


def unreadable_files(records: DataFrame) -> DataFrame:
    """Return each `file_id` that has a `file_fault`. This only parses the headers."""
    return (
        records.filter("file_fault IS NOT NULL")
        .groupBy("file_id")
        .agg(F.min("file_fault").alias("file_fault"))
    )


def _scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    if isinstance(paths, str):
        require_delivery(spark, paths)
        paths = [paths]
    reader = spark.read.format("text").options(recursiveFileLookup=True, lineSep="\n")
    return load_paths(spark, reader, paths).withColumn(
        "file_id", F.col("_metadata.file_path")
    )


def _split(pieces: DataFrame) -> DataFrame:
    """Look up the feed fields' positions in each piece's header and extract those fields from its records."""
    header = F.transform(
        csv_text.fields(csv_text.first_record("content")), csv_text.unquote
    )
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in FEED_HEADERS.values()
    )
    fault_sql = """
        CASE WHEN NOT is_valid_utf8(content) THEN 'bad_encoding'
             WHEN runs_away THEN 'bad_quoting'
             WHEN NOT has_header THEN 'bad_header' END
    """
    files = (
        pieces.withColumn("content", csv_text.strip_byte_order_mark("content"))
        # Wrap the header in a generator so that later projections and filters do not re-evaluate it.
        .withColumn("header", F.explode(F.array(header)))
        .withColumn("places", F.expr(f"array({positions_sql})"))
        .withColumn("has_header", F.expr("coalesce(array_min(places) >= 0, false)"))
        .withColumns(
            {"file_fault": F.expr(fault_sql), "records": csv_text.records("content")}
        )
    )
    records = files.selectExpr(
        "file_id",
        "records_before",
        "file_fault",
        "places",
        "posexplode_outer(IF(file_fault IS NULL, slice(records, 2, size(records)), NULL)) AS (index, record)",
    )
    return (
        records.withColumn("fields", csv_text.fields(F.col("record")))
        .selectExpr(
            "file_id",
            "records_before + index + 1 AS line_no",
            "file_fault",
            *(
                f"get(fields, places[{index}]) AS {field}"
                for index, field in enumerate(FEED_FIELDS)
            ),
        )
        .withColumns({field: csv_text.unquote(F.col(field)) for field in FEED_FIELDS})
    )
