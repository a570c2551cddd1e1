"""Copy a warehouse with consecutive ids so that it fits a relational schema with 32-bit keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from coachyard.jobs.migration import ConstraintError
from coachyard.jobs.upkeep import reset_core_tables
from coachyard.operators.frames import union_all
from coachyard.schema import CORE_TABLES, TRIPS, Table
from coachyard.session import run_concurrently
from coachyard.sources.scratch import scratch_scope
from coachyard.sources.serial import with_new_ids
from coachyard.sources.tables import TableSource
from coachyard.sources.warehouse import Warehouse

ID_MAPPING = Table(
    "id_mapping", {"table_name": "string", "old_id": "bigint", "new_id": "bigint"}
)


def renumber_ids(spark: SparkSession, source: TableSource, root: str) -> Warehouse:
    """Overwrite the core tables at `root` with those from `source`, renumbering each from 1 in id order.

    Foreign keys are remapped, `ID_MAPPING` records the old and new ids, and columns use the `narrow_key_types` schema.
    An integer overflow or orphaned foreign key fails the job before anything is written to `root`.
    """

    def assign_ids(table: Table) -> DataFrame:
        return with_new_ids(
            source.read(table).withColumnRenamed(table.key, "old_id").orderBy("old_id"),
            table.key,
            0,
        )

    with scratch_scope(spark):
        renumbered_dfs = dict(
            zip(CORE_TABLES, run_concurrently(spark, assign_ids, CORE_TABLES))
        )
        output_dfs = {
            table: _remap_foreign_keys(table, renumbered_dfs) for table in CORE_TABLES
        }
        if violations := union_all(
            _find_int32_overflows(table, df) for table, df in output_dfs.items()
        ).collect():
            details = "; ".join(
                f"{count} values of {column}" for column, count in violations
            )
            raise ConstraintError(
                f"Too large for 32 bits, or without a member: {details}"
            )

        warehouse = Warehouse.create(spark, root)
        with warehouse.changing() as draft:
            reset_core_tables(draft)
            run_concurrently(
                spark,
                lambda table: draft.replace(narrow_key_types(table), output_dfs[table]),
                CORE_TABLES,
            )
            id_map_dfs = (
                df.selectExpr(
                    f"'{table.name}' AS table_name", "old_id", f"{table.key} AS new_id"
                )
                for table, df in renumbered_dfs.items()
            )
            draft.replace(ID_MAPPING, union_all(id_map_dfs))
    return warehouse


def narrow_key_types(table: Table) -> Table:
    """Return the table definition with every `bigint` column except the trip id narrowed to `int`."""
    narrowed_types = {
        column: "int" for column in table.columns_of("bigint") if column != TRIPS.key
    }
    return replace(table, columns={**table.columns, **narrowed_types})


def _remap_foreign_keys(
    table: Table, renumbered_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    df = renumbered_dfs[table]
    for column, parent in table.parents.items():
        id_map_df = renumbered_dfs[parent].selectExpr(
            f"old_id AS {column}", f"{parent.key} AS new_reference"
        )
        df = (
            df.join(id_map_df, column, "left")
            .drop(column)
            .withColumnRenamed("new_reference", column)
        )
    return df


def _find_int32_overflows(table: Table, df: DataFrame) -> DataFrame:
    """Return a violation count for each required 32-bit column that has null or out-of-range values."""
    columns = [
        column
        for column in narrow_key_types(table).columns_of("int")
        if column in table.required
    ]
    counts_df = df.selectExpr(
        *(
            f"count_if(try_cast({column} AS INT) IS NULL) AS {column}"
            for column in columns
        )
    )
    violations_df = counts_df.unpivot([], None, "name", "count").filter("count > 0")
    return violations_df.selectExpr(f"'{table.name}.' || name AS name", "count")
