"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from coachyard.session import is_local
from coachyard.sources.files import TemporaryFolder, escape_glob, write_parquet

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, valid until the enclosing scope or the application ends."""
    return (
        f"{_current_scope.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit. Long-running jobs need this to avoid accumulating them."""
    folder = TemporaryFolder(spark, _application_folder(spark))
    token = _current_scope.set(folder.uri)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back, using the `spark` session if given.

    This truncates the lineage and gives the result size statistics. When joined back to a large table, it is
    broadcast if small enough and otherwise reshuffled, which lets Spark split skewed partitions.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.option("maxRecordsPerFile", rows_per_file or 0).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_with(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute aggregate metrics over all its rows in the same pass."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    observed = write_parquet(df, path, metrics)
    return spark.read.schema(df.schema).parquet(escape_glob(path)), observed


def _application_folder(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    with _application_folders_lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, shared_dir).uri
        return _application_folders[key]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
