"""Graph analytics on the network of companies, routes and cities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import in_month
from coachyard.operators.components import label_components
from coachyard.operators.propagation import LEFT, fit_factors, page_rank
from coachyard.operators.similarity import top_overlaps
from coachyard.schema import ROUTE, SERVICE
from coachyard.sources.scratch import materialize


def closest_rivals(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each company's top N competitors by route overlap."""
    company_routes = (
        trips.select(*SERVICE).distinct().select("company_id", F.struct(*ROUTE))
    )
    return top_overlaps(company_routes, top_n).selectExpr(
        "id AS company_id",
        "position AS rival_rank",
        "other AS rival_id",
        "shared AS shared_routes",
        "overlap",
    )


def competition_groups(trips: DataFrame) -> DataFrame:
    """Group companies into separate markets: the connected components of companies that share a route.

    Linking each company to one representative per route gives the same components as linking all pairs.
    """
    services = materialize(trips.select(*SERVICE).distinct())
    routes = materialize(
        services.groupBy(*ROUTE).agg(F.min("company_id").alias("representative"))
    )
    edges = services.join(routes, list(ROUTE)).select("company_id", "representative")
    companies = edges.groupBy("company_id").agg(
        F.expr("count_if(company_id = representative) AS routes")
    )
    companies = label_components(companies, "company_id", edges).withColumnRenamed(
        "component", "group_id"
    )
    group_stats = companies.groupBy("group_id").agg(
        F.count("*").alias("group_companies"), F.sum("routes").alias("group_routes")
    )
    return companies.join(materialize(group_stats), "group_id").select(
        "company_id", *group_stats.columns
    )


def network_rank(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the bipartite graph of companies and origin cities, weighted by trip count."""
    edges = trips.groupBy("company_id", "origin_city_id").count()
    return page_rank(
        edges, "company_id", "origin_city_id", "count", iterations, damping
    ).selectExpr(
        f"IF(side = {LEFT}, 'company', 'city') AS node_type", "id AS node_id", "score"
    )


def balance_flow_matrix(
    trips: DataFrame, month_before: date, month_after: date, iterations: int = 10
) -> DataFrame:
    """Scale one month's route flows to another month's city and terminal totals (iterative proportional fitting).

    If `trips_after` exceeds `expected_trips`, the route grew more than its city and terminal totals explain.
    Only routes with trips in both months are included.
    """
    is_before = in_month("arrived_at", month_before)
    is_after = in_month("arrived_at", month_after)
    flows = materialize(
        trips.filter(is_before | is_after)
        .groupBy(*ROUTE)
        .agg(
            F.count_if(is_before).alias("trips_before"),
            F.count_if(is_after).alias("trips_after"),
        )
        .filter("trips_before > 0 AND trips_after > 0")
    )
    city_factors, terminal_factors = fit_factors(
        flows,
        ["origin_city_id"],
        ["terminal_id"],
        "trips_before",
        "trips_after",
        iterations,
    )
    return (
        flows.join(
            city_factors.withColumnRenamed("factor", "city_factor"), "origin_city_id"
        )
        .join(
            terminal_factors.withColumnRenamed("factor", "terminal_factor"),
            "terminal_id",
        )
        .selectExpr(
            *flows.columns,
            "trips_before * city_factor * terminal_factor AS expected_trips",
        )
    )
