"""Shared plan utilities: default dates, input readers and scratch warehouses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coachyard.jobs.upkeep import copy_tables, shallow_clone_tables
from coachyard.schema import ARRIVAL_FILES, Table
from coachyard.sources.archive import unpack_files
from coachyard.sources.scratch import scratch_path
from coachyard.sources.tables import TableFolder, TableSource
from coachyard.sources.warehouse import Draft, Warehouse

# Default dates, used unless a plan's caller overrides them.
HOLIDAY = date(2024, 12, 25)
NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
TRAINING_CUTOFF = date(2024, 12, 18)
AS_OF = datetime(2025, 1, 15)


def open_tables(spark: SparkSession, folder: str) -> TableSource:
    """Open the tables in `folder`, which is either a warehouse or a folder of `<name>.parquet` tables."""
    warehouse = Warehouse(spark, folder)
    return warehouse.draft() if warehouse.exists() else TableFolder(spark, folder)


def read(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from `folder`, raising an error if it does not exist."""
    return read_all(spark, folder, table)[0]


def read_all(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, all from the same snapshot if `folder` is a warehouse."""
    source = open_tables(spark, folder)
    for table in tables:
        if isinstance(source, Draft) and table.name not in source.tables():
            raise FileNotFoundError(
                f"The warehouse at {folder} has no table {table.name}"
            )
    return [source.read(table) for table in tables]


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse.create(spark, scratch_path(spark, "warehouse"))


def clone_warehouse(
    spark: SparkSession,
    folder: str,
    linked: Sequence[Table] = (),
    copied: Sequence[Table] = (),
) -> Warehouse:
    """Copy tables into a scratch warehouse. `linked` tables from a plain Parquet folder are copy-on-write."""
    warehouse = create_empty_warehouse(spark)
    source = open_tables(spark, folder)
    if not isinstance(source, TableFolder):
        linked, copied = (), (*linked, *copied)
    if linked:
        shallow_clone_tables(warehouse, source, linked)
    if copied:
        copy_tables(warehouse, source, copied)
    return warehouse


def unpack_deliveries(spark: SparkSession, folder: str) -> str:
    """Extract the archived source CSV files into a scratch folder and return its path."""
    csv_folder = scratch_path(spark, "deliveries")
    unpack_files(read(spark, folder, ARRIVAL_FILES), csv_folder)
    return csv_folder
