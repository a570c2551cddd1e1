"""Route clustering by hourly arrival profile.

Uses k-means with routes weighted by trip count. MLlib's implementation ignores weights during initialization,
so it seeds from low-volume routes whose profiles are mostly noise. Here each new centroid is seeded from the
route with the largest weighted distance to its nearest centroid. Only centroids are collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import arrival_hour
from coachyard.schema import ROUTE, Table
from coachyard.sources.scratch import materialize
from coachyard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

type Profile = list[float]

PROFILE_CENTRES = Table(
    "route_profile_centres",
    {"cluster_no": "int", "arrival_hour": "int", "share": "double"},
)

HOURS = range(24)


def cluster_routes(
    warehouse: Warehouse, trips: DataFrame, clusters: int = 4, most_iterations: int = 50
) -> DataFrame:
    """Assign each route a `cluster_no` and write the cluster centroids to `PROFILE_CENTRES`.

    A route's profile is the share of its trips in each hour of the day. If k-means does not converge within
    `most_iterations`, log a warning and return the latest assignments.
    """
    counts = ", ".join(f"count_if(arrival_hour = {hour})" for hour in HOURS)
    routes = materialize(
        trips.select(*ROUTE, arrival_hour())
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("trip_count"), F.expr(f"array({counts}) AS by_hour"))
        .withColumn(
            "profile", F.expr("transform(by_hour, trips -> trips / trip_count)")
        )
    )

    centroids: list[Profile] = []
    for _ in range(most_iterations):
        previous_centroids = _add_farthest_centres(routes, centroids, clusters)
        assignments = _with_nearest_centre(routes, previous_centroids)
        centroids = [
            profile for _, profile in sorted(_mean_profiles(assignments).collect())
        ]
        if centroids == previous_centroids:
            break
    else:
        log.warning(
            "The route types did not converge in %d iterations", most_iterations
        )

    hourly = _mean_profiles(assignments).selectExpr(
        "cluster_no", "posexplode(profile) AS (arrival_hour, share)"
    )
    with warehouse.changing() as transaction:
        transaction.replace(PROFILE_CENTRES, hourly)
    return assignments.select(*ROUTE, "trip_count", "cluster_no")


def _add_farthest_centres(
    routes: DataFrame, centroids: list[Profile], clusters: int
) -> list[Profile]:
    """Add centroids by weighted farthest-first selection until there are `clusters` or every route matches one."""
    while len(centroids) < clusters:
        candidates = _with_nearest_centre(routes, centroids).filter("distance > 0")
        farthest = candidates.orderBy(F.expr("-trip_count * distance"), *ROUTE).first()
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids


def _with_nearest_centre(routes: DataFrame, centroids: list[Profile]) -> DataFrame:
    """Add the nearest centroid's `cluster_no` and squared `distance`. With no centroids, the distance is 1."""
    if not centroids:
        return routes.withColumns({"distance": F.lit(1.0), "cluster_no": F.lit(0)})
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in enumerate(centroids)
    )
    return routes.withColumn("nearest", F.array_min(F.array(*candidates))).select(
        *routes.columns, "nearest.*"
    )


def _squared_distance(centroid: Profile) -> Column:
    shares = ", ".join(f"{share}D" for share in centroid)
    return F.expr(
        f"aggregate(zip_with(profile, array({shares}), (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap)"
    )


def _mean_profiles(assignments: DataFrame) -> DataFrame:
    shares = ", ".join(f"sum(by_hour[{hour}]) / sum(trip_count)" for hour in HOURS)
    return assignments.groupBy("cluster_no").agg(F.expr(f"array({shares}) AS profile"))
