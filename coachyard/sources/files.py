"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark supports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from coachyard.session import overridden

# Above 128 groups, a task that collects lines by file falls back to sort-based aggregation.
SMALL_FILES_PER_TASK = 100


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the names from the JVM as one string, because a Py4J call per name is slow for large directories.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a file containing `text`. Raise `FileExistsError` if it already exists."""
        temp_path = self._java("org.apache.hadoop.fs.Path")(
            self._path.getParent(), f".{uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.uri)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)


class TemporaryFolder(Location):
    """A randomly named directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/coachyard-{uuid4().hex}")
        self.create_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that make parallel file listing use one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack about `SMALL_FILES_PER_TASK` small files per task. Large files still split by size."""
    size_setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", size_setting.strip().lower()
    ).groups()
    max_partition_bytes = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    return {
        "spark.sql.files.openCostInBytes": str(
            max_partition_bytes // SMALL_FILES_PER_TASK
        )
    }


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load the given files or directories without glob expansion."""
    # Pass the paths to the JVM as one string, because a Py4J call per path is slow when there are many files.
    java_paths = spark._jvm.java.util.regex.Pattern.compile("\0").split(
        escape_glob("\0".join(paths)), -1
    )
    with overridden(spark, listing_settings(spark)):
        return DataFrame(reader._jreader.load(java_paths), spark)


def listed_files(scan: DataFrame) -> DataFrame:
    """Return the URI of each of a scan's input files as `file_id`, including empty files that produce no rows."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    listing = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Strip an empty URI authority to match the scan's `_metadata.file_path`.
    return DataFrame(listing.toDF(), spark).select(
        F.regexp_replace("value", "^([^/]+:)///", "$1/").alias("file_id")
    )


def write_parquet(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    partition_by: str | None = None,
) -> dict[str, Any]:
    """Write `df` as Parquet to a new directory and return the aggregates in `metrics`, computed in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.parquet(path, partitionBy=partition_by)
    return observation.get
