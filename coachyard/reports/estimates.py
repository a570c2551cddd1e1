"""Approximate reports based on samples and on sketches that use bounded memory regardless of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import (
    arrival_date,
    arrival_hour,
    duration_minutes,
    month_start,
    time_band,
)
from coachyard.operators.sampling import sample_per_stratum
from coachyard.schema import ROUTE

# 2^14 HyperLogLog buckets take at most 16 KiB and have a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Pre-aggregate frequent-item sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 64


def service_sketches(trips: DataFrame) -> DataFrame:
    """Count trips and build a mergeable HLL sketch of (company, origin city) pairs per terminal and day."""
    return trips.groupBy("terminal_id", arrival_date()).agg(
        F.count("*").alias("total_trips"),
        F.hll_sketch_agg(F.xxhash64("company_id", "origin_city_id"), SKETCH_BITS).alias(
            "sketch"
        ),
    )


def distinct_services(sketches: DataFrame) -> DataFrame:
    """Estimate each terminal's daily and monthly distinct services using only `service_sketches` output."""
    daily = sketches.withColumnRenamed("arrival_date", "period_start")
    monthly = daily.groupBy(
        "terminal_id", month_start("period_start").alias("period_start")
    ).agg(
        F.sum("total_trips").alias("total_trips"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    periods = daily.withColumn("grain", F.lit("day")).unionByName(
        monthly.withColumn("grain", F.lit("month"))
    )
    return periods.select(
        "terminal_id",
        "grain",
        "period_start",
        "total_trips",
        F.hll_sketch_estimate("sketch").alias("services"),
    )


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations by terminal and time band."""
    quantiles = F.percentile_approx(
        "duration_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        trips.select("terminal_id", time_band(arrival_hour()), duration_minutes())
        .filter("duration_minutes > 0")
        .groupBy("terminal_id", "time_band")
        .agg(F.count("*").alias("trip_count"), quantiles.alias("minutes"))
        .selectExpr(
            "* EXCEPT (minutes)",
            "minutes[0] AS p50_minutes",
            "minutes[1] AS p90_minutes",
            "minutes[2] AS p99_minutes",
        )
    )


def heavy_routes(
    trips: DataFrame, min_share: float = 0.0025, tolerance: float = 0.0004
) -> DataFrame:
    """Find heavy-hitter routes with an estimated `min_share` or more of all trips, in one pass with bounded memory.

    The error is at most `tolerance` times the total trip count, regardless of row order: a frequent-items
    sketch that tracks m items has an error bound of 3.5 / m.
    """
    max_items = math.ceil(3.5 / tolerance)
    route_key = f"concat_ws(' ', {', '.join(ROUTE)})"
    sketches = (
        trips.withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("part")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate({route_key}, {max_items}) AS sketch"),
        )
    )
    # Without a grouping key, each empty partition would emit an empty sketch, which Spark cannot merge.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr("sum(trips) AS all_trips"),
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .selectExpr("all_trips", f"inline(approx_top_k_estimate(sketch, {max_items}))")
        .filter(F.col("count") >= F.col("all_trips") * min_share)
        .selectExpr(
            *(
                f"bigint(split_part(item, ' ', {position})) AS {key}"
                for position, key in enumerate(ROUTE, 1)
            ),
            "count AS estimated_trips",
            "all_trips",
        )
    )


def sample_trips_by_company(
    trips: DataFrame, downsample_factor: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified audit sample covering every company. Weights sum to the total trip count."""
    columns = ["trip_id", "company_id", "arrived_at", "passengers"]
    sampled = sample_per_stratum(
        trips.select(*columns), "company_id", "trip_id", downsample_factor, seed
    )
    return sampled.select(*columns, "weight")
