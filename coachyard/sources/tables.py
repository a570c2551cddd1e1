"""Tables stored as plain Parquet, with one `<name>.parquet` file or directory per table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from coachyard.functions.times import on_days
from coachyard.schema import Table
from coachyard.sources.files import escape_glob


class TableSource(Protocol):
    """A readable source of tables, such as a directory, a warehouse or an unpublished draft."""

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given arrival dates."""


@dataclass(frozen=True)
class TableFolder:
    """A read-only directory of Parquet tables."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        return read_parquet(self.spark, self.path(table), table, days)


def read_parquet(
    spark: SparkSession, path: str, table: Table, days: Collection[date] | None = None
) -> DataFrame:
    """Read Parquet with the table's declared schema, avoiding a schema inference job."""
    df = (
        spark.read.schema(table.ddl)
        .parquet(escape_glob(path))
        .selectExpr(*table.columns)
    )
    return df if days is None else df.filter(on_days(table.day_of, days))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")
