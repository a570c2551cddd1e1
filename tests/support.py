"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coachyard import Warehouse
from coachyard.schema import CORE_TABLES, INCOMING_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Trip(NamedTuple):
    trip_id: int
    terminal_id: int
    company_id: int
    origin_city_id: int
    vehicle_class_id: int
    departed_at: datetime
    arrived_at: datetime
    passengers: int


def make_trip(
    trip_id: int, arrived: str | datetime, minutes: int = 60, **overrides: int | None
) -> Trip:
    """Build a trip with 10 passengers and all dimension IDs set to 1, then apply `overrides`."""
    arrived_at = (
        datetime.fromisoformat(arrived) if isinstance(arrived, str) else arrived
    )
    return Trip(
        trip_id, 1, 1, 1, 1, arrived_at - timedelta(minutes=minutes), arrived_at, 10
    )._replace(**overrides)


def create_arrow_table(ddl: str, data: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in data], schema
    )


def create_df(spark: SparkSession, ddl: str, data: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, data), ddl)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_nulls_first(rows(df, *columns))


def sort_nulls_first(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def write_csv_files(folder: Path, **contents: str) -> str:
    """Write each keyword argument to `<name>.csv` in `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


def copy_warehouse(warehouse: Warehouse, folder: Path) -> Warehouse:
    shutil.copytree(warehouse.root.removeprefix("file:"), folder)
    return Warehouse(warehouse.spark, str(folder))


def get_current_version(warehouse: Warehouse) -> int:
    return warehouse.newest_version()[0]


def query_parquet_tables(folder: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for table in (*CORE_TABLES, *INCOMING_TABLES):
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{folder}/{table.name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def fail(*_arguments: object, **_options: object) -> None:
    """Raise an OSError. Patch this over a job step to simulate a failure."""
    raise OSError("broken on purpose")
