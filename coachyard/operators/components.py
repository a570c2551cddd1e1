"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
each iteration halves the length of a chain, and no adjacency lists are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.sources.scratch import materialize, materialize_with


def label_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`: the smallest id reachable from each node. `edges` has two id columns, in either order."""
    labels = _connect(edges.toDF("a", "b")).selectExpr(
        f"node AS {id_col}", "lowest AS component"
    )
    return nodes.join(labels, id_col, "left").withColumn(
        "component", F.coalesce("component", id_col)
    )


def _connect(edges: DataFrame) -> DataFrame:
    """Iterate until every component is a star, then return each connected `node` with its component's `lowest` id."""
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, low)")
        nodes, metrics = materialize_with(
            endpoints.groupBy("node").agg(
                F.min("low").alias("lowest"), F.count("*").alias("degree")
            ),
            {"unsettled": F.expr("count_if(lowest < node AND degree > 1)")},
        )
        if not metrics["unsettled"]:
            return nodes
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    return edges.join(nodes.withColumnRenamed("node", "low"), "low").selectExpr(
        "high", "lowest AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    return edges.join(min_neighbours, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
