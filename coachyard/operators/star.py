"""Dimension lookups between the feed's natural keys and the warehouse's surrogate keys.

The joins have no broadcast hint, because companies and cities grow with the data. Spark broadcasts a
dimension while its files are small, and otherwise shuffles it and splits skewed partitions. Cities and
subregions are joined sequentially, because Spark could not estimate their size if they were pre-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coachyard.schema import CITIES, NAME_FIELDS, SUBREGIONS, TRIPS, Table
from coachyard.sources.tables import TableSource

TRIP_DIMENSIONS = tuple(TRIPS.parents.values())

# The foreign key column that references each dimension.
ID_COLUMNS = {SUBREGIONS: SUBREGIONS.key} | {
    table: column for column, table in TRIPS.parents.items()
}


def alias_dimension_columns(dimension: Table, members: DataFrame) -> DataFrame:
    """Rename a dimension's id to its foreign key column and its name to the matching feed field."""
    return members.withColumnsRenamed(
        {dimension.key: ID_COLUMNS[dimension], "name": NAME_FIELDS[dimension]}
    )


def natural_key_fields(dimension: Table) -> list[str]:
    """Return the feed fields that form the natural key. A city's name is only unique within its subregion."""
    return [NAME_FIELDS[table] for table in (dimension, *dimension.parents.values())]


def build_lookup(tables: TableSource, dimension: Table) -> DataFrame:
    """Return the surrogate key and natural key of each dimension member."""
    members = alias_dimension_columns(dimension, tables.read(dimension))
    if dimension is CITIES:
        members = members.join(build_lookup(tables, SUBREGIONS), SUBREGIONS.key)
    return members.select(ID_COLUMNS[dimension], *natural_key_fields(dimension))


def with_names(
    rows: DataFrame, tables: TableSource, dimensions: Sequence[Table] = TRIP_DIMENSIONS
) -> DataFrame:
    """Add dimension names by joining on ids. Rows with an unmatched id are dropped."""
    for dimension in dimensions:
        for table in (dimension, *dimension.parents.values()):
            rows = rows.join(
                alias_dimension_columns(table, tables.read(table)), ID_COLUMNS[table]
            )
    return rows


def with_ids(
    rows: DataFrame,
    tables: TableSource,
    dimensions: Sequence[Table] = TRIP_DIMENSIONS,
    how: str = "inner",
) -> DataFrame:
    """Add dimension ids by exact name match. Unmatched rows are dropped, or get a null id in a left join."""
    join_order = dict.fromkeys(
        table
        for dimension in dimensions
        for table in (*dimension.parents.values(), dimension)
    )
    for table in join_order:
        rows = rows.join(
            alias_dimension_columns(table, tables.read(table)),
            [NAME_FIELDS[table], *table.parents],
            how,
        )
    return rows
