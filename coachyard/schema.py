"""The data model: five dimensions, the trips fact table, its daily summary and three input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

BUCKETS = 32


class Partitioning(NamedTuple):
    """A table's partition column, its data type, and the SQL expression that derives it."""

    column: str
    kind: str
    value: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns, constraints and storage layout.

    Attributes:
        columns: Spark SQL type by column name, in table order.
        serial: whether the first column is a surrogate primary key, generated for rows written without one.
        nullable: the columns that may contain nulls.
        unique: the natural key.
        parents: the dimension that each foreign key column references.
        name_limit: the maximum length of the `name` column, in code points.
        day_of: the date or timestamp column used to partition the table by calendar day.
        bucket_of: the columns used to hash-partition a table that has no date partitioning.
    """

    name: str
    columns: Mapping[str, str]
    serial: bool = False
    nullable: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    name_limit: int | None = None
    day_of: str | None = None
    bucket_of: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, day_of: str | None = None) -> Table:
        """Define a derived table with the schema of `df` and no constraints."""
        return cls(name, dict(df.dtypes), day_of=day_of)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def partitioning(self) -> Partitioning | None:
        if self.bucket_of:
            return Partitioning(
                "bucket",
                "int",
                f"pmod(xxhash64({', '.join(self.bucket_of)}), {BUCKETS})",
            )
        return (
            Partitioning("arrival_date", "date", f"to_date({self.day_of})")
            if self.day_of
            else None
        )

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.nullable]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def columns_of(self, data_type: str) -> list[str]:
        """Return the names of the columns with the given Spark SQL type."""
        return [column for column in self.columns if self.columns[column] == data_type]


def _flat_dimension(name: str, key: str, name_limit: int) -> Table:
    columns = {key: "bigint", "name": "string"}
    return Table(name, columns, serial=True, unique=("name",), name_limit=name_limit)


TERMINALS = _flat_dimension("terminals", "terminal_id", 100)
COMPANIES = _flat_dimension("companies", "company_id", 255)
SUBREGIONS = _flat_dimension("subregions", "subregion_id", 100)
VEHICLE_CLASSES = _flat_dimension("vehicle_classes", "vehicle_class_id", 100)

CITIES = Table(
    "cities",
    {"city_id": "bigint", "name": "string", "subregion_id": "bigint"},
    serial=True,
    unique=("name", "subregion_id"),
    parents={"subregion_id": SUBREGIONS},
    name_limit=100,
)

TRIPS = Table(
    "trips",
    {
        "trip_id": "bigint",
        "terminal_id": "bigint",
        "company_id": "bigint",
        "origin_city_id": "bigint",
        "vehicle_class_id": "bigint",
        "departed_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
        "passengers": "int",
    },
    serial=True,
    parents={
        "terminal_id": TERMINALS,
        "company_id": COMPANIES,
        "origin_city_id": CITIES,
        "vehicle_class_id": VEHICLE_CLASSES,
    },
    day_of="arrived_at",
)

# The same table with lineage columns: a trip's source file or staged batch, and its position in the
# file. Both are null for trips imported from elsewhere.
TRACED_TRIPS = replace(
    TRIPS, columns={**TRIPS.columns, "source": "string", "source_line": "bigint"}
)

DAILY_STATS = Table(
    "daily_stats",
    {
        "stat_id": "bigint",
        "arrival_date": "date",
        "terminal_id": "bigint",
        "company_id": "bigint",
        "total_trips": "bigint",
        "total_passengers": "bigint",
        "avg_minutes": "int",
        "updated_at": "timestamp_ntz",
    },
    serial=True,
    nullable=("avg_minutes",),
    unique=("arrival_date", "terminal_id", "company_id"),
    parents={"terminal_id": TERMINALS, "company_id": COMPANIES},
    day_of="arrival_date",
)

FLAT_DIMENSIONS = (TERMINALS, COMPANIES, SUBREGIONS, VEHICLE_CLASSES)
DIMENSIONS = (*FLAT_DIMENSIONS, CITIES)
CORE_TABLES = (*DIMENSIONS, TRIPS, DAILY_STATS)

# The Spanish names of the core tables and their columns, for databases and queries that use them.
SPANISH_TABLES = {
    "terminals": "terminales",
    "companies": "empresas",
    "subregions": "subregiones",
    "cities": "ciudades",
    "vehicle_classes": "clases_vehiculo",
    "trips": "viajes",
    "daily_stats": "estadisticas_diarias",
}
SPANISH_COLUMNS = {
    "name": "nombre",
    "company_id": "empresa_id",
    "city_id": "ciudad_id",
    "vehicle_class_id": "clase_vehiculo_id",
    "trip_id": "viaje_id",
    "origin_city_id": "origen_ciudad_id",
    "departed_at": "fecha_salida",
    "arrived_at": "fecha_llegada",
    "passengers": "cantidad_pasajeros",
    "stat_id": "estadistica_id",
    "arrival_date": "fecha_llegada_dia",
    "total_trips": "total_viajes",
    "total_passengers": "total_pasajeros",
    "avg_minutes": "tiempo_promedio_minutos",
    "updated_at": "ultima_actualizacion",
}


def in_spanish(table: Table) -> Table:
    """Return a core table's columns and constraints with their Spanish names."""
    column_mapping = {
        column: SPANISH_COLUMNS.get(column, column) for column in table.columns
    }
    return Table(
        SPANISH_TABLES[table.name],
        {
            column_mapping[column]: data_type
            for column, data_type in table.columns.items()
        },
        nullable=tuple(map(column_mapping.get, table.nullable)),
        unique=tuple(map(column_mapping.get, table.unique)),
        parents={
            column_mapping[column]: in_spanish(parent)
            for column, parent in table.parents.items()
        },
        name_limit=table.name_limit,
    )


# A route runs from a city to a terminal. A service is a route operated by one company.
ROUTE = ("origin_city_id", "terminal_id")
SERVICE = (*ROUTE, "company_id")

# The composite key of a feed record.
RECORD = ("file_id", "line_no")

# Errors that make a file unreadable: invalid UTF-8, a stray quote spanning megabytes, or a missing header field.
FILE_FAULTS = ("bad_encoding", "bad_quoting", "bad_header")

# Maps each of the feed's eight fields to its header name in the input CSV files.
FEED_HEADERS = {
    "terminal_name": "nombre_terminal",
    "company_name": "nombre_empresa",
    "subregion": "subregion",
    "origin_city": "nombre_ciudad_origen",
    "vehicle_class": "clase_vehiculo",
    "departed_at": "fecha_salida",
    "arrived_at": "fecha_llegada",
    "passengers": "cantidad_pasajeros",
}
FEED_FIELDS = tuple(FEED_HEADERS)
TIME_FIELDS = ("departed_at", "arrived_at")

# The feed field that supplies each dimension's `name` column.
NAME_FIELDS = {
    TERMINALS: "terminal_name",
    COMPANIES: "company_name",
    SUBREGIONS: "subregion",
    CITIES: "origin_city",
    VEHICLE_CLASSES: "vehicle_class",
}
NAME_LIMITS = {
    name_field: table.name_limit for table, name_field in NAME_FIELDS.items()
}

ARRIVALS = Table(
    "arrivals",
    {
        "file_id": "bigint",
        "line_no": "int",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(FEED_FIELDS, "string"),
    },
    nullable=FEED_FIELDS,
)

ARRIVAL_FILES = Table(
    "arrival_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
)

STAGED_TRIPS = Table(
    "staged_trips",
    {
        "batch_id": "bigint",
        "staged_at": "timestamp_ntz",
        **TRIPS.columns,
        "passengers": "bigint",
    },
    nullable=tuple(TRIPS.columns),
)

INCOMING_TABLES = (ARRIVALS, ARRIVAL_FILES, STAGED_TRIPS)
