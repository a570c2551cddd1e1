"""Test publishing, cloning and maintenance of warehouse tables."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from coachyard import TableFolder, Warehouse
from coachyard.jobs import upkeep
from coachyard.jobs.publish import export_trip_details
from coachyard.jobs.renumbering import ID_MAPPING, renumber_ids
from coachyard.schema import COMPANIES, TERMINALS, TRIPS
from coachyard.sources.serial import with_new_ids
from coachyard.sources.warehouse import ConcurrentWriteError
from tests.awkward_tables import write_tables
from tests.support import create_df, rows, collect_sorted_rows, make_trip

FIRST = date(2024, 12, 1)
SECOND = date(2024, 12, 2)
TWO_DAY_TRIPS = [make_trip(1, "2024-12-01 23:59"), make_trip(50, "2024-12-02 00:00")]


def create_names_df(spark, *names):
    return create_df(spark, "name string", zip(names)).coalesce(1)


def append(warehouse, table, df):
    with warehouse.changing() as draft:
        draft.append(table, df)


def test_writes_are_visible_only_after_publish(spark, warehouse):
    draft = warehouse.draft()
    draft.append(COMPANIES, create_names_df(spark, "Alfa"))
    assert rows(draft.read(COMPANIES)) == [(1, "Alfa")]
    assert warehouse.read(COMPANIES).isEmpty()
    draft.publish()
    assert rows(warehouse.read(COMPANIES)) == [(1, "Alfa")]


def test_replace_preserves_reader_snapshot_and_does_not_reuse_ids(spark, warehouse):
    append(warehouse, COMPANIES, create_names_df(spark, "Alfa"))
    snapshot_df = warehouse.read(COMPANIES)
    with warehouse.changing() as draft:
        draft.replace(COMPANIES, create_names_df(spark, "Beta"))
    assert rows(snapshot_df) == [(1, "Alfa")]
    assert rows(warehouse.read(COMPANIES)) == [(2, "Beta")]


def test_concurrent_transactions_conflict_only_on_shared_tables(spark, warehouse):
    same_table = warehouse.draft()
    dependent = warehouse.draft()
    independent = warehouse.draft()
    same_table.append(COMPANIES, create_names_df(spark, "Beta"))
    dependent.save("company_list", dependent.read(COMPANIES))
    independent.append(TERMINALS, create_names_df(spark, "Norte"))
    append(warehouse, COMPANIES, create_names_df(spark, "Alfa"))

    for stale_draft in (same_table, dependent):
        with pytest.raises(ConcurrentWriteError, match="companies"):
            stale_draft.publish()
    independent.publish()

    assert rows(warehouse.read(COMPANIES)) == [(1, "Alfa")]
    assert rows(warehouse.read(TERMINALS)) == [(1, "Norte")]


def test_task_retries_do_not_affect_rows_ids_or_counts(spark, warehouse):
    def make_name_or_fail(row_id):
        if row_id % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("broken on purpose")
        return f"Company {row_id}"

    names = spark.range(3000, numPartitions=3).select(
        F.udf(make_name_or_fail)("id").alias("name")
    )
    with warehouse.changing() as draft:
        write_result = draft.append(COMPANIES, names)

    ids, names = zip(*rows(warehouse.read(COMPANIES)))
    assert write_result.count == len(ids) == len(set(ids)) == len(set(names)) == 3000
    assert warehouse.draft().last_id(COMPANIES) == max(ids) == 3000


def test_new_ids_are_consecutive_and_existing_ids_are_preserved(spark_at_scale):
    input_df = (
        spark_at_scale.range(900)
        .repartition(7)
        .selectExpr("IF(id % 3 = 0, id, NULL) AS key", "id")
    )
    result = rows(
        with_new_ids(input_df.filter("spark_partition_id() != 2"), "key", 5000)
    )
    new_keys = sorted(key for key, row_id in result if row_id % 3)
    assert new_keys == list(range(5001, 5001 + len(new_keys)))
    assert all(key == row_id for key, row_id in result if not row_id % 3)


def test_reading_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).read(TRIPS)


def test_root_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path / "año [2024] 50%"))
    append(warehouse, TRIPS, create_df(spark, TRIPS.ddl, TWO_DAY_TRIPS))
    assert collect_sorted_rows(warehouse.read(TRIPS)) == TWO_DAY_TRIPS


def test_modifying_shallow_clone_leaves_source_unchanged(spark, warehouse, tmp_path):
    source = TableFolder(spark, write_tables(tmp_path, {"trips": TWO_DAY_TRIPS}))
    upkeep.shallow_clone_tables(warehouse, source)
    with warehouse.changing() as draft:
        draft.replace_parts(
            TRIPS, draft.read(TRIPS, [SECOND]).drop("trip_id"), [SECOND]
        )

    unchanged_trip, renumbered_trip = collect_sorted_rows(warehouse.read(TRIPS))
    assert unchanged_trip == TWO_DAY_TRIPS[0]
    assert renumbered_trip[0] == 51
    assert collect_sorted_rows(source.read(TRIPS)) == TWO_DAY_TRIPS


def test_compaction_preserves_rows_and_unused_paths_are_safe_to_delete(
    spark, warehouse
):
    late_trip = make_trip(60, "2024-12-01 08:00")
    append(warehouse, TRIPS, create_df(spark, TRIPS.ddl, TWO_DAY_TRIPS))
    append(warehouse, TRIPS, create_df(spark, TRIPS.ddl, [late_trip]))

    assert upkeep.compact(warehouse, "trips") == [FIRST]
    unused_paths = [
        Path(path.removeprefix("file:")) for path in upkeep.find_unused_paths(warehouse)
    ]
    version_files = unused_paths[:3]
    data_dirs = unused_paths[3:]
    for file in version_files:
        file.unlink()
    for directory in data_dirs:
        shutil.rmtree(directory)

    assert sorted(directory.name.partition("=")[0] for directory in data_dirs) == [
        "arrival_date",
        "write",
    ]
    assert upkeep.find_unused_paths(warehouse) == []
    assert len(warehouse.read(TRIPS).inputFiles()) == 2
    assert collect_sorted_rows(warehouse.read(TRIPS)) == [*TWO_DAY_TRIPS, late_trip]


def test_id_sequence_continues_after_dimension_compaction(spark, warehouse):
    append(warehouse, COMPANIES, create_names_df(spark, "Alfa"))
    append(warehouse, COMPANIES, create_names_df(spark, "Beta"))
    upkeep.compact(warehouse, "companies")
    assert len(warehouse.read(COMPANIES).inputFiles()) == 1
    append(warehouse, COMPANIES, create_names_df(spark, "Gama"))
    assert collect_sorted_rows(warehouse.read(COMPANIES)) == [
        (1, "Alfa"),
        (2, "Beta"),
        (3, "Gama"),
    ]


def test_renumber_ids_downcasts_to_int_and_is_idempotent(spark, tmp_path):
    tables = {
        "subregions": [(2**40, "Este"), (-5, "Oeste")],
        "cities": [(90, "Pueblo", -5), (7, "Pueblo", 2**40)],
    }
    first_copy = renumber_ids(
        spark,
        TableFolder(spark, write_tables(tmp_path, tables)),
        str(tmp_path / "copy"),
    )
    second_copy = renumber_ids(spark, first_copy, str(tmp_path / "again"))
    for warehouse in (first_copy, second_copy):
        assert collect_sorted_rows(warehouse.read("cities")) == [
            (1, "Pueblo", 2),
            (2, "Pueblo", 1),
        ]
    stored_types = spark.read.parquet(*first_copy.read("cities").inputFiles()).dtypes
    assert stored_types == [
        ("city_id", "int"),
        ("name", "string"),
        ("subregion_id", "int"),
    ]
    assert collect_sorted_rows(first_copy.read(ID_MAPPING), "old_id", "new_id") == [
        (-5, 1),
        (7, 1),
        (90, 2),
        (2**40, 2),
    ]
    assert second_copy.read(ID_MAPPING).filter("old_id != new_id").isEmpty()
