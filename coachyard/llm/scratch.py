"""Materialize intermediate tables for jobs with corpus-sized shuffles."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coachyard.session import overridden
from coachyard.sources.files import escape_glob
from coachyard.sources.scratch import materialize, scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch folder and let Spark clean up its shuffle files immediately."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build_fn` and delete the intermediate tables it created."""
    return materialize_results(spark, lambda: [build_fn()])[0]


def materialize_results(
    spark: SparkSession, build_fn: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize the DataFrames returned by `build_fn` and delete the intermediate tables it created."""
    folder = scratch_path(spark, "results")
    results = []
    with scratch_scope(spark), overridden(spark, _SHUFFLE_CLEANUP_CONF):
        for index, df in enumerate(build_fn()):
            df.write.parquet(f"{folder}/{index}")
            results.append(
                spark.read.schema(df.schema).parquet(escape_glob(f"{folder}/{index}"))
            )
    return results
