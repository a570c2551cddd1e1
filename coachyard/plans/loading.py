"""Ingestion plans that load source files and records into a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions.numbers import traffic_aggregates
from coachyard.jobs import load, publish, upkeep
from coachyard.jobs.dimensions import extend_dimensions
from coachyard.operators.frames import union_all
from coachyard.operators.parsing import file_verdicts, parse_records
from coachyard.operators.star import build_lookup, with_names
from coachyard.plans.context import (
    AS_OF,
    HOLIDAY,
    create_empty_warehouse,
    read,
    unpack_deliveries,
    clone_warehouse,
)
from coachyard.reports.summary import in_report_order
from coachyard.schema import (
    ARRIVAL_FILES,
    ARRIVALS,
    CITIES,
    CORE_TABLES,
    DIMENSIONS,
    FEED_FIELDS,
    FLAT_DIMENSIONS,
    SUBREGIONS,
    TRACED_TRIPS,
    TRIPS,
    Table,
)
from coachyard.sources.archive import unpacked_file_id
from coachyard.sources.csv_feed import split_records
from coachyard.sources.scratch import scratch_path
from coachyard.sources.warehouse import Draft, Warehouse


def files_to_reports(
    spark: SparkSession, folder: str, day: date = HOLIDAY, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild a warehouse from the source CSV files, write its reports, and return the daily report."""
    root = scratch_path(spark, "warehouse")
    publish.rebuild_from_files(
        spark, unpack_deliveries(spark, folder), root, day, as_of
    )
    return in_report_order(Warehouse(spark, root).read("daily_report"))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source CSV files into an empty warehouse, and return read, rejected and stored counts."""
    warehouse = create_empty_warehouse(spark)
    load.load_folder(warehouse, unpack_deliveries(spark, folder))
    tables = warehouse.draft()
    load_metrics = tables.read(load.LOADED_FILES).selectExpr(
        "count_if(status != 'sound') AS files_refused",
        "coalesce(sum(record_count) FILTER (WHERE status = 'sound'), 0) AS records_read",
        "coalesce(sum(incomplete_records) FILTER (WHERE status = 'sound'), 0) AS records_dropped",
    )
    table_counts = _row_counts(tables, (*DIMENSIONS, TRIPS)).toDF("item", "row_count")
    return table_counts.union(load_metrics.unpivot([], None, "item", "row_count"))


def load_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the incoming records, and return the new trips with their dimension names."""
    warehouse = clone_warehouse(spark, folder, linked=(*DIMENSIONS, TRIPS))
    report = load.load_records(warehouse, read(spark, folder, ARRIVALS))
    return with_names(report.trips.read(), warehouse.draft()).select(
        "trip_id", *FEED_FIELDS
    )


def load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure during a batched load, resume the load, and return each file's status and counts."""
    warehouse = create_empty_warehouse(spark)
    arrivals = read(spark, folder, ARRIVALS)
    first_attempt = load.written_batches(warehouse, arrivals, batches=3)
    for batch in islice(first_attempt, 1):
        batch.publish()
    # Simulate a crash after the second batch's trips are written but before they are committed.
    next(first_attempt, None)
    load.load_in_batches(Warehouse(spark, warehouse.root), arrivals, batches=1)

    file_totals = (
        warehouse.read(TRACED_TRIPS).groupBy("source").agg(*traffic_aggregates())
    )
    return (
        warehouse.read(load.LOADED_FILES)
        .join(file_totals, "source", "left")
        .selectExpr(
            "bigint(source) AS file_id",
            "IF(status = 'sound', 'loaded', 'refused') AS status",
            "record_count AS rows_read",
            "coalesce(total_trips, 0) AS trips_loaded",
            "coalesce(total_passengers, 0) AS passengers_loaded",
        )
    )


def schema_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a populated warehouse, and list every table's columns with its row counts before and after."""
    warehouse = clone_warehouse(spark, folder, copied=CORE_TABLES)
    before = _row_counts(warehouse.draft(), CORE_TABLES).toDF(
        "table_name", "rows_before"
    )
    reset_draft = upkeep.reset(spark, warehouse.root).draft()

    def describe_table(table: Table) -> DataFrame:
        rows = reset_draft.read(table)
        counts = rows.selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS rows_after"
        )
        return counts.select("*", F.posexplode(F.lit(rows.columns)))

    after = union_all(map(describe_table, reset_draft.tables().values()))
    return after.join(before, "table_name").selectExpr(
        "table_name",
        "col AS column_name",
        "pos + 1 AS column_position",
        "rows_before",
        "rows_after",
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the source CSV files as numbered records of eight string fields."""
    records = load.scan_folder(
        create_empty_warehouse(spark), unpack_deliveries(spark, folder)
    )
    return records.select(
        unpacked_file_id("file_id"), F.expr("int(line_no) AS record_no"), *FEED_FIELDS
    )


def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source file's validation status and its first malformed record, if any."""
    results = file_verdicts(
        parse_records(split_records(read(spark, folder, ARRIVAL_FILES)))
    )
    return results.withColumn(
        "first_malformed_record", F.expr("int(first_malformed_record)")
    )


def parse_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the incoming records into typed columns, and label each as usable, incomplete or malformed."""
    return parse_records(read(spark, folder, ARRIVALS)).select(
        "file_id", "line_no", *FEED_FIELDS, "status"
    )


def quarantine_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid incoming records, and list every invalid field with its failure reason."""
    quarantined = load.quarantine_records(
        create_empty_warehouse(spark), read(spark, folder, ARRIVALS)
    )
    return quarantined.select("file_id", "line_no", F.inline("faults"))


def build_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new incoming names into the four flat dimensions, and return all their members."""
    tables, last_ids = _load_incoming_dimensions(spark, folder, FLAT_DIMENSIONS)
    return union_all(
        tables.read(table).selectExpr(
            f"'{table.name}' AS dimension",
            "name",
            f"{table.key} > {last_ids[table]} AS is_new",
            f"{table.key} AS member_id",
        )
        for table in FLAT_DIMENSIONS
    )


def build_child_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new incoming cities and their subregions into the dimensions, and return all cities."""
    tables, last_ids = _load_incoming_dimensions(spark, folder, (SUBREGIONS, CITIES))
    return build_lookup(tables, CITIES).selectExpr(
        "origin_city AS city_name",
        "subregion",
        f"origin_city_id > {last_ids[CITIES]} AS is_new",
        "origin_city_id AS city_id",
    )


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build trip facts, with source lineage, from incoming records whose names all match existing members."""
    warehouse = clone_warehouse(spark, folder, linked=(*DIMENSIONS, TRIPS))
    report = load.load_records(
        warehouse, read(spark, folder, ARRIVALS), add_members=False
    )
    return report.trips.read().selectExpr(
        "bigint(source) AS file_id", "int(source_line) AS line_no", *TRIPS.columns
    )


def _load_incoming_dimensions(
    spark: SparkSession, folder: str, dimensions: Sequence[Table]
) -> tuple[Draft, dict[Table, int]]:
    warehouse = clone_warehouse(spark, folder, copied=dimensions)
    with warehouse.changing() as draft:
        last_ids = {table: draft.last_id(table) for table in dimensions}
        extend_dimensions(draft, read(spark, folder, ARRIVALS), dimensions)
    return warehouse.draft(), last_ids


def _row_counts(source: Draft, tables: Sequence[Table]) -> DataFrame:
    tagged_rows = union_all(
        source.read(table).selectExpr(f"'{table.name}' AS name") for table in tables
    )
    counts = tagged_rows.selectExpr(
        *(f"count_if(name = '{table.name}') AS {table.name}" for table in tables)
    )
    return counts.unpivot([], None, "name", "rows")
