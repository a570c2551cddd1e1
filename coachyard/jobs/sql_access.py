"""Register temporary views and functions for querying the warehouse with Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from coachyard.reports.summary import daily_totals
from coachyard.schema import CORE_TABLES, SPANISH_COLUMNS, SPANISH_TABLES, TRIPS, Table
from coachyard.sources.tables import TableSource
from coachyard.sources.warehouse import Warehouse, with_partition_column

SPANISH_FUNCTION = "calcular_duracion_promedio"


def register_warehouse(warehouse: Warehouse) -> None:
    """Register a snapshot view of each table, and the average duration function under its English and Spanish names.

    Partitioned tables expose `arrival_date` so that date filters benefit from partition pruning.
    """
    snapshot = warehouse.draft()
    register_views(snapshot, map(with_partition_column, snapshot.tables().values()))
    for name in ("avg_trip_minutes", SPANISH_FUNCTION):
        register_avg_trip_minutes(snapshot.read(with_partition_column(TRIPS)), name)


def register_views(source: TableSource, tables: Iterable[Table] = CORE_TABLES) -> None:
    """Register each table as a temporary view. Core tables also get a view with Spanish table and column names."""
    for table in tables:
        df = source.read(table)
        df.createOrReplaceTempView(table.name)
        if table.name in SPANISH_TABLES:
            df.withColumnsRenamed(SPANISH_COLUMNS).createOrReplaceTempView(
                SPANISH_TABLES[table.name]
            )


def register_avg_trip_minutes(
    trips_df: DataFrame, name: str = "avg_trip_minutes"
) -> None:
    """Create or replace the temporary SQL function `name(day, terminal_id, company_id)`.

    It returns the rounded average duration, or null if no trips match. Spark inlines it as a filtered scan for
    literal arguments, or as one aggregation and one join for column arguments, so it never runs a query per row.
    """
    spark = trips_df.sparkSession
    daily_totals(trips_df).createOrReplaceTempView(f"{name}_totals")
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.sql(f"""
        CREATE TEMPORARY FUNCTION {name}(on_day DATE, at_terminal BIGINT, of_company BIGINT) RETURNS INT
        RETURN (
            SELECT max(avg_minutes) FROM {name}_totals
            WHERE arrival_date = on_day AND terminal_id = at_terminal AND company_id = of_company
        )
        """)
