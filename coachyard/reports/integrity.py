"""Reports on warehouse constraint violations and on anomalies that the constraints do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import (
    MAX_PLAUSIBLE_MINUTES,
    duration_minutes,
    has_plausible_duration,
)
from coachyard.operators.components import label_components
from coachyard.operators.constraints import (
    count_violations,
    exceeds_int,
    exceeds_length,
)
from coachyard.operators.frames import explode_rows, union_all
from coachyard.operators.spelling import one_edit_links
from coachyard.schema import (
    ARRIVALS,
    CITIES,
    CORE_TABLES,
    DIMENSIONS,
    NAME_LIMITS,
    STAGED_TRIPS,
    SUBREGIONS,
    TRIPS,
)
from coachyard.sources.scratch import materialize
from coachyard.sources.tables import TableSource


def staged_nulls(staged: DataFrame) -> DataFrame:
    """Count nulls in required columns per batch, omitting columns with no nulls."""
    null_counts = (
        F.expr(f"count_if({column} IS NULL) AS {column}") for column in TRIPS.required
    )
    return (
        staged.groupBy("batch_id")
        .agg(F.count("*").alias("batch_rows"), *null_counts)
        .unpivot(["batch_id", "batch_rows"], TRIPS.required, "column_name", "null_rows")
        .filter("null_rows > 0")
        .select("batch_id", "column_name", "null_rows", "batch_rows")
    )


def staged_id_clashes(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Find staged trip ids that are duplicated or already stored, and count their distinct staged versions."""
    staged = staged.filter("trip_id IS NOT NULL")
    versions = staged.groupBy(*TRIPS.columns).agg(
        F.count("*").alias("copies"), F.min("batch_id").alias("batch_id")
    )
    staged_counts = versions.groupBy("trip_id").agg(
        F.sum("copies").alias("staged_rows"),
        F.count("*").alias("staged_versions"),
        F.min("batch_id").alias("first_batch_id"),
    )
    stored_counts = (
        trips.join(staged.select("trip_id").distinct(), "trip_id", "left_semi")
        .groupBy("trip_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        staged_counts.join(stored_counts, "trip_id", "left")
        .fillna(0, ["stored_rows"])
        .filter("staged_rows + stored_rows > 1")
        .select(
            "trip_id", "staged_rows", "stored_rows", "staged_versions", "first_batch_id"
        )
    )


def staged_orphans(staged: DataFrame, tables: TableSource) -> DataFrame:
    """Find staged foreign keys with no matching dimension row, and count the affected rows and batches."""
    join_keys = ["column_name", "orphan_id"]
    dimension_ids = union_all(
        tables.read(parent).selectExpr(
            f"'{column}' AS column_name", f"{parent.key} AS orphan_id"
        )
        for column, parent in TRIPS.parents.items()
    )
    return (
        staged.unpivot("batch_id", list(TRIPS.parents), *join_keys)
        .filter("orphan_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_id").alias("batch_count"),
        )
        .join(dimension_ids, join_keys, "left_anti")
    )


def oversized_values(arrivals: DataFrame, staged: DataFrame) -> DataFrame:
    """Find feed names that exceed their column's length limit and staged passenger counts that overflow an int."""
    too_long = {
        field: exceeds_length(field, limit) for field, limit in NAME_LIMITS.items()
    }
    long_names = explode_rows(
        {"column_name": F.lit(field), "bad_value": F.when(is_too_long, F.col(field))}
        for field, is_too_long in too_long.items()
    )
    names = arrivals.filter(F.greatest(*too_long.values())).select(
        F.lit(ARRIVALS.name).alias("table_name"), long_names
    )
    overflows = staged.filter(exceeds_int("passengers")).select(
        F.lit(STAGED_TRIPS.name),
        F.lit("passengers"),
        F.col("passengers").cast("string"),
    )
    return (
        names.dropna()
        .union(overflows)
        .groupBy(*names.columns)
        .agg(F.count("*").alias("row_count"))
    )


def audit_constraints(
    tables: TableSource, staged: DataFrame | None = None
) -> DataFrame:
    """Count constraint violations by table and rule, treating any `staged` trips as already appended."""
    audits = []
    for table in CORE_TABLES:
        df = tables.read(table)
        if table is TRIPS and staged is not None:
            df = df.unionByName(staged.select(*TRIPS.columns))
        audits.append(
            count_violations(df, table, tables).selectExpr(
                f"'{table.name}' AS table_name", "*"
            )
        )
    return union_all(audits)


def unused_members(tables: TableSource) -> DataFrame:
    """Find dimension members that no trip references. Subregions are referenced indirectly through cities."""
    foreign_keys = {**TRIPS.parents, SUBREGIONS.key: SUBREGIONS}
    referenced = (
        tables.read(TRIPS)
        .select(*TRIPS.parents)
        .distinct()
        .join(
            tables.read(CITIES).withColumnRenamed(CITIES.key, "origin_city_id"),
            "origin_city_id",
            "left",
        )
        .selectExpr(
            *(f"{column} AS {table.name}" for column, table in foreign_keys.items())
        )
        .unpivot([], None, "dimension", "member_id")
        .distinct()
    )
    members = union_all(
        tables.read(table).selectExpr(
            f"'{table.name}' AS dimension", f"{table.key} AS member_id", "name"
        )
        for table in DIMENSIONS
    )
    return members.join(
        materialize(referenced), ["dimension", "member_id"], "left_anti"
    )


def implausible_trips(trips: DataFrame) -> DataFrame:
    """Count implausible durations and passenger counts per company, and compute mean duration with and without them."""
    is_implausible = ~has_plausible_duration() | (F.col("passengers") < 0)
    return (
        trips.select(
            "company_id",
            "passengers",
            duration_minutes(),
            is_implausible.alias("flagged"),
        )
        .groupBy("company_id")
        .agg(
            F.expr("count(*) AS total_trips"),
            F.expr("count_if(duration_minutes <= 0) AS nonpositive_durations"),
            F.expr(
                f"count_if(duration_minutes > {MAX_PLAUSIBLE_MINUTES}) AS overlong_durations"
            ),
            F.expr("count_if(passengers < 0) AS negative_counts"),
            F.expr("count_if(flagged) AS flagged_trips"),
            F.expr("avg(duration_minutes) AS mean_minutes"),
            F.expr(
                "avg(duration_minutes) FILTER (WHERE NOT flagged) AS clean_mean_minutes"
            ),
        )
    )


def company_name_clusters(companies: DataFrame) -> DataFrame:
    """Cluster possible duplicate companies as connected components of names one edit apart, ignoring case."""
    edges = one_edit_links(companies.select("company_id", F.lower("name")))
    clustered = label_components(companies, "company_id", edges).withColumnRenamed(
        "component", "cluster_id"
    )
    cluster_sizes = materialize(
        clustered.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    )
    return clustered.join(cluster_sizes, "cluster_id").select(
        "company_id", "name", "cluster_id", "cluster_size"
    )
