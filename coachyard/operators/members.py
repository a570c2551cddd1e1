"""Members of multiple dimensions in long format, so a single scan of the feed covers all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.functions.feed import parse_field
from coachyard.operators.frames import explode_rows, union_all
from coachyard.operators.star import ID_COLUMNS, natural_key_fields, build_lookup
from coachyard.schema import NAME_FIELDS, Table
from coachyard.sources.tables import TableSource

# Natural key of a dimension member. `parent` is the subregion for a city, and an empty string otherwise.
MEMBER_KEY = ["dimension", "name", "parent"]


def explode_members(records: DataFrame, dimensions: Sequence[Table]) -> DataFrame:
    """Explode each record into one row per `MEMBER_KEY` it references, skipping missing and overlong names."""
    fields = (NAME_FIELDS[table] for table in dimensions)
    parsed = records.withColumns({field: parse_field(field) for field in fields})
    return parsed.select(
        "*", explode_rows(_member_columns(table) for table in dimensions)
    ).dropna(subset=MEMBER_KEY)


def stored_members(tables: TableSource, dimensions: Sequence[Table]) -> DataFrame:
    """Return the `MEMBER_KEY` columns and `member_id` of every stored member of the given dimensions."""

    def read_members(table: Table) -> DataFrame:
        return build_lookup(tables, table).select(
            *_member_columns(table).values(), ID_COLUMNS[table]
        )

    return union_all(
        read_members(table).toDF(*MEMBER_KEY, "member_id") for table in dimensions
    )


def _member_columns(dimension: Table) -> dict[str, Column]:
    name, *parent = natural_key_fields(dimension)
    return dict(
        zip(
            MEMBER_KEY,
            (
                F.lit(dimension.name),
                F.col(name),
                F.col(*parent) if parent else F.lit(""),
            ),
        )
    )
