"""A warehouse of versioned Parquet tables with staged writes and atomic commits.

Plain Parquet has no transactions, so a job never writes to a directory that readers use. It stages new
directories through a `Draft`, then publishes one small version file listing each table's current directories:

    <root>/_versions/0000000007.json
    <root>/companies/write=<id>/part-*.parquet
    <root>/trips/write=<id>/arrival_date=2024-12-25/part-*.parquet

A job that fails before publishing leaves the tables unchanged. Files are never overwritten or deleted, so
running queries stay valid.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import filterfalse
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions.times import on_days
from coachyard.schema import CORE_TABLES, Table
from coachyard.sources.files import Location, load_paths, write_parquet
from coachyard.sources.serial import with_new_ids
from coachyard.sources.tables import empty_table, read_parquet

# Partitions are identified by date or bucket number.
type Parts = Collection[date | int]

_publish_lock = Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table that this job read or wrote. It is safe to retry."""


@dataclass(frozen=True)
class WriteResult:
    """A write's row count, partition dates and requested metrics, plus a callable that reads its rows back."""

    count: int
    days: list[date]
    metrics: Mapping[str, Any]
    read: Callable[[], DataFrame]


@dataclass
class TableManifest:
    """One table's entry in a version file.

    Attributes:
        folders: the data directories, relative to the table's root.
        linked: the path to external Parquet data included in the table, except for `replaced_days`.
        last_id: the highest id the table has ever contained, if known.
        progress: checkpoint metadata for resumable jobs.
    """

    columns: dict[str, str]
    serial: bool
    day_of: str | None
    bucket_of: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    linked: str | None = None
    replaced_days: list[str] = field(default_factory=list)
    last_id: int | None = None
    progress: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """The tables under one root directory, as of the latest published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).uri

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse at `root`, initializing it with the seven empty core tables if it does not exist."""
        warehouse = cls(spark, root)
        if not warehouse.exists():
            warehouse.write_version(
                1, {table.name: _empty_manifest(table) for table in CORE_TABLES}
            )
        return warehouse

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, table: Table | str, partitions: Parts | None = None) -> DataFrame:
        """Read a table's published rows. Derived tables, such as reports, are read by name."""
        draft = self.draft()
        return draft.read(
            draft.tables()[table] if isinstance(table, str) else table, partitions
        )

    def draft(self) -> Draft:
        """Open a draft on a snapshot of the latest version. Later versions are not visible to it."""
        _, manifests = self.newest_version()
        return Draft(self, manifests)

    @contextmanager
    def changing(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block exits without an exception."""
        draft = self.draft()
        yield draft
        draft.publish()

    def newest_version(self) -> tuple[int, dict[str, TableManifest]]:
        """Return the latest version number and its manifests, keyed by table name."""
        version = max(self.versions(), default=None)
        if version is None:
            raise FileNotFoundError(f"There is no warehouse at {self.root}")
        entries = json.loads(
            Location(self.spark, self.version_path(version)).read_text()
        )
        return version, {
            name: TableManifest(**entry) for name, entry in entries.items()
        }

    def write_version(
        self, version: int, manifests: Mapping[str, TableManifest]
    ) -> None:
        """Publish a version, raising `ConcurrentWriteError` if it already exists."""
        entries = {name: asdict(manifest) for name, manifest in manifests.items()}
        try:
            Location(self.spark, self.version_path(version)).create_text(
                json.dumps(entries, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another application published to {self.root} first"
            ) from error

    def version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def versions(self) -> list[int]:
        names = Location(self.spark, f"{self.root}/_versions").names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]


class Draft:
    """A transaction: a warehouse snapshot plus staged writes that other readers cannot see until `publish`."""

    def __init__(self, warehouse: Warehouse, manifests: dict[str, TableManifest]):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._tables = manifests
        self._started_from = deepcopy(manifests)
        self._read_tables: set[str] = set()

    def tables(self) -> dict[str, Table]:
        """Return all table definitions by name, with the schemas they were created or written with."""
        return {
            name: Table(
                name,
                entry.columns,
                entry.serial,
                day_of=entry.day_of,
                bucket_of=tuple(entry.bucket_of),
            )
            for name, entry in self._tables.items()
        }

    def read(self, table: Table, partitions: Parts | None = None) -> DataFrame:
        """Read the table (empty if never written). With `partitions`, all others are pruned before file listing."""
        self._read_tables.add(table.name)
        manifest = self._tables.get(table.name) or _empty_manifest(table)
        folders = (
            manifest.folders
            if partitions is None
            else list(filter(_partition_filter(partitions), manifest.folders))
        )
        if not manifest.linked:
            return self._read_folders(table, folders)

        df = read_parquet(self.spark, manifest.linked, table, partitions)
        if manifest.replaced_days:
            df = df.filter(
                ~on_days(
                    table.day_of,
                    [date.fromisoformat(day) for day in manifest.replaced_days],
                )
            )
        if (spec := table.partitioning) and spec.column in table.columns:
            df = df.withColumn(spec.column, F.expr(spec.value))
        return df.unionByName(self._read_folders(table, folders)) if folders else df

    def written_days(self, table: Table) -> list[date]:
        """Return the date of each partition directory. A date appears once per append that wrote to it."""
        return [
            _parse_partition_date(folder) for folder in self._contents(table).folders
        ]

    def last_id(self, table: Table) -> int:
        """Return the high-water mark for assigning new ids. Only a linked table needs a one-time scan."""
        manifest = self._contents(table)
        if manifest.last_id is None and manifest.linked:
            linked = read_parquet(self.spark, manifest.linked, table)
            manifest.last_id = linked.agg(F.max(table.key)).first()[0]
        return manifest.last_id or 0

    def progress(self, table: Table) -> dict[str, Any]:
        """Return the mutable checkpoint metadata for resumable jobs. It is published atomically with the data."""
        return self._contents(table).progress

    def create(self, table: Table) -> None:
        """Create an empty table, replacing it if it already exists."""
        self._tables[table.name] = _empty_manifest(table)

    def drop(self, table: Table) -> None:
        self._tables.pop(table.name, None)

    def link(self, table: Table, path: str) -> None:
        """Create the table as a copy-on-write clone of existing Parquet data. The source is never modified."""
        self.create(table)
        self._contents(table).linked = Location(self.spark, path).uri

    def append(
        self, table: Table, df: DataFrame, metrics: Mapping[str, Column] | None = None
    ) -> WriteResult:
        """Append `df` to the table, computing the aggregates in `metrics` during the write.

        If `df` lacks a serial table's key column, its rows are assigned the next ids.
        """
        aggregates = {"_count": F.count("*"), **(metrics or {})}
        if table.serial:
            aggregates["_last_id"] = F.max(table.key)
        folder = f"write={uuid4().hex}"
        path = f"{self._warehouse.root}/{table.name}/{folder}"
        partition_col = table.partitioning and table.partitioning.column
        observed = write_parquet(
            self._lay_out(table, df), path, aggregates, partition_col
        )

        if partition_col:
            folders = [
                f"{folder}/{name}"
                for name in Location(self.spark, path).names()
                if name.startswith(partition_col)
            ]
        else:
            folders = [folder] if observed["_count"] else []
        days = (
            [_parse_partition_date(partition_dir) for partition_dir in folders]
            if table.day_of
            else []
        )

        manifest = self._contents(table)
        manifest.columns.update(table.columns)
        manifest.folders += folders
        known_ids = [
            max_id
            for max_id in (manifest.last_id, observed.get("_last_id"))
            if max_id is not None
        ]
        manifest.last_id = max(known_ids, default=None)
        return WriteResult(
            observed["_count"],
            days,
            observed,
            lambda: self._read_folders(table, folders),
        )

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite the table with `df`, which may be derived from the table itself. Old ids are not reused."""
        new_manifest = _empty_manifest(table)
        new_manifest.progress = self.progress(table)
        if table.serial:
            new_manifest.last_id = self.last_id(table) or None
        self._tables[table.name] = new_manifest
        return self.append(table, df)

    def save(self, name: str, df: DataFrame, day_of: str | None = None) -> WriteResult:
        """Create or overwrite a derived table, such as a report."""
        return self.replace(Table.like(name, df, day_of), df)

    def replace_parts(
        self, table: Table, df: DataFrame, partitions: Parts
    ) -> WriteResult:
        """Overwrite the given date or bucket partitions with `df`."""
        manifest = self._contents(table)
        manifest.folders = list(
            filterfalse(_partition_filter(partitions), manifest.folders)
        )
        if manifest.linked:
            manifest.replaced_days = sorted(
                {*manifest.replaced_days, *map(str, partitions)}
            )
        return self.append(table, df)

    def publish(self) -> None:
        """Commit all staged writes atomically, using optimistic concurrency control.

        Jobs on different tables can run concurrently. If another job has since modified a table that this
        draft read or wrote, nothing is published and `ConcurrentWriteError` is raised.
        """
        changed = _changed_tables(self._started_from, self._tables)
        if not changed:
            return
        with _publish_lock:
            version, latest = self._warehouse.newest_version()
            if conflicts := _changed_tables(self._started_from, latest) & (
                changed | self._read_tables
            ):
                raise ConcurrentWriteError(
                    f"Another job changed {', '.join(sorted(conflicts))} while this one ran"
                )
            committed = {
                name: manifest
                for name, manifest in latest.items()
                if name not in changed
            }
            staged = {
                name: manifest
                for name, manifest in self._tables.items()
                if name in changed
            }
            self._warehouse.write_version(version + 1, committed | staged)
        self._started_from = deepcopy(self._tables)

    def _contents(self, table: Table) -> TableManifest:
        return self._tables.setdefault(table.name, _empty_manifest(table))

    def _lay_out(self, table: Table, df: DataFrame) -> DataFrame:
        """Prepare `df` for writing: assign ids if missing, rebalance by partition and cast to the table's schema."""
        if table.serial and table.key not in df.columns:
            df = with_new_ids(
                df.select(list(table.columns)[1:]), table.key, self.last_id(table)
            )
        if spec := table.partitioning:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.withColumn(spec.column, F.expr(spec.value)).hint(
                "rebalance", spec.column
            )
        columns = with_partition_column(table).columns
        return df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
        )

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        base = f"{self._warehouse.root}/{table.name}"
        schema = f"{with_partition_column(table).ddl}, write string"
        reader = (
            self.spark.read.format("parquet").schema(schema).option("basePath", base)
        )
        return load_paths(
            self.spark, reader, [f"{base}/{folder}" for folder in folders]
        ).selectExpr(*table.columns)


def with_partition_column(table: Table) -> Table:
    """Return the table definition with its partition column, if any. Filtering on it enables partition pruning."""
    return (
        replace(table, columns={**table.columns, spec.column: spec.kind})
        if (spec := table.partitioning)
        else table
    )


def _partition_filter(partitions: Parts) -> Callable[[str], bool]:
    partition_values = set(map(str, partitions))
    return lambda folder: folder.rpartition("=")[2] in partition_values


def _empty_manifest(table: Table) -> TableManifest:
    return TableManifest(
        dict(table.columns), table.serial, table.day_of, list(table.bucket_of)
    )


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _changed_tables(
    before: Mapping[str, TableManifest], after: Mapping[str, TableManifest]
) -> set[str]:
    return {
        name
        for name in before.keys() | after.keys()
        if before.get(name) != after.get(name)
    }
