"""Warehouse setup, reset and maintenance jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from coachyard.jobs.load import LOADED_FILES, REPAIRED_RECORDS
from coachyard.schema import CORE_TABLES, Table
from coachyard.session import run_concurrently
from coachyard.sources.files import Location
from coachyard.sources.tables import TableFolder, TableSource
from coachyard.sources.warehouse import Draft, Warehouse


def reset(spark: SparkSession, root: str) -> Warehouse:
    """Create the warehouse at `root` if needed and empty its seven core tables."""
    warehouse = Warehouse.create(spark, root)
    with warehouse.changing() as draft:
        reset_core_tables(draft)
    return warehouse


def reset_core_tables(draft: Draft) -> None:
    """Drop and recreate the seven core tables, and drop the trip load tracking tables. Other tables are unaffected."""
    for table in CORE_TABLES:
        draft.create(table)
    draft.drop(LOADED_FILES)
    draft.drop(REPAIRED_RECORDS)


def copy_tables(
    warehouse: Warehouse, source: TableSource, tables: Sequence[Table] = CORE_TABLES
) -> None:
    """Overwrite tables with full copies from a folder or another warehouse, partitioned by day."""
    with warehouse.changing() as draft:
        run_concurrently(
            warehouse.spark,
            lambda table: draft.replace(table, source.read(table)),
            tables,
        )


def shallow_clone_tables(
    warehouse: Warehouse, source: TableFolder, tables: Sequence[Table] = CORE_TABLES
) -> None:
    """Replace tables with copy-on-write shallow clones. No data is copied, so the source must not change."""
    with warehouse.changing() as draft:
        for table in tables:
            draft.link(table, source.path(table))


def compact(warehouse: Warehouse, table_name: str) -> list[date]:
    """Compact the daily partitions that appends have fragmented across folders, and return their dates."""
    with warehouse.changing() as draft:
        table = draft.tables()[table_name]
        if not table.day_of:
            draft.replace(table, draft.read(table).hint("rebalance"))
            return []
        days = sorted(
            day
            for day, count in Counter(draft.written_days(table)).items()
            if count > 1
        )
        draft.replace_parts(table, draft.read(table, days), days)
    return days


def find_unused_paths(warehouse: Warehouse) -> list[str]:
    """List old version files and the folders orphaned by overwrites or failed jobs.

    The paths are not deleted, because only an operator can confirm that no job or query is still using them.
    """
    latest_version, tables = warehouse.newest_version()
    in_use = {
        f"{warehouse.root}/{name}/{folder}"
        for name, table in tables.items()
        for folder in table.folders
    }
    partly_in_use = {folder.rpartition("/")[0] for folder in in_use}

    def list_paths(parent: str, prefix: str | tuple[str, ...] = "") -> list[str]:
        return [
            f"{parent}/{name}"
            for name in Location(warehouse.spark, parent).names()
            if name.startswith(prefix)
        ]

    unused_paths = [
        warehouse.version_path(version)
        for version in warehouse.versions()
        if version < latest_version
    ]
    for table_dir in list_paths(warehouse.root):
        for write_dir in list_paths(table_dir, "write="):
            paths = (
                list_paths(write_dir, ("arrival_date=", "bucket="))
                if write_dir in partly_in_use
                else [write_dir]
            )
            unused_paths += [path for path in paths if path not in in_use]
    return unused_paths
