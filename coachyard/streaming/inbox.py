"""Streaming file sources, and replay of historical data through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coachyard.operators.frames import split_by_range
from coachyard.schema import Table
from coachyard.sources.files import Location, escape_glob
from coachyard.sources.scratch import scratch_path

# By default, a file source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def watch_table(
    spark: SparkSession, input_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream rows from the Parquet files that land in `input_dir`."""
    reader = spark.readStream.schema(table.ddl).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(escape_glob(input_dir))


def watch_paths(spark: SparkSession, input_dir: str, files_per_batch: int) -> DataFrame:
    """Stream the path of each file that lands under `input_dir` as `file_id`, without opening the files."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )
    paths = reader.load(escape_glob(input_dir)).selectExpr(
        "_metadata.file_path AS file_id"
    )
    # Coalesce because Spark plans a task for every few files, even though their contents are not read.
    return paths.coalesce(spark.sparkContext.defaultParallelism)


def replay(
    df: DataFrame,
    order_by: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `df` through a streaming job in batches, in ascending order of `order_by`.

    The query is started once per batch and must stop after processing the available data. Each run resumes
    from the checkpoint, as it would under a scheduler.
    """
    spark = df.sparkSession
    input_dir = scratch_path(spark, "inbox")
    Location(spark, input_dir).create_folder()
    stream = spark.readStream.schema(df.schema).parquet(escape_glob(input_dir))
    for batch in split_by_range(df, F.col(order_by), num_batches) or [df]:
        batch.write.mode("append").parquet(input_dir)
        start_query(stream).awaitTermination()
