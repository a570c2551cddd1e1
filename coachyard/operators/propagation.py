"""Iterative message passing on a weighted bipartite graph, such as companies and cities.

In each step, every node sends its value along its edges and the receivers aggregate the messages. To avoid
join skew, the edges of high-degree nodes are salted into buckets (the `lane` column) and the node's value is
replicated once per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.operators.frames import explode_rows
from coachyard.sources.scratch import materialize, materialize_with

LINKS_PER_LANE = 20_000
STEPS_PER_WRITE = 7

LEFT, RIGHT = 0, 1


def page_rank(
    edges: DataFrame,
    left: str,
    right: str,
    weight: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Run weighted PageRank on undirected edges and return each node's `side` (`LEFT` or `RIGHT`), `id` and `score`."""
    directed = _directed_edges(edges, [left], [right], {"weight": weight})
    # A node's value is its score per unit of edge weight. Scores have a mean of 1 until the final normalization.
    nodes, metrics = materialize_with(
        _aggregate_messages(directed, "1 / sum(weight)"), {"nodes": F.count("*")}
    )
    update_expr = f"(1 - {damping}D + {damping}D * sum(weight * value)) / sum(weight)"
    return _propagate(nodes, [directed] * iterations, update_expr).selectExpr(
        "node[0] AS side",
        "node[1] AS id",
        f"value * strength / {metrics['nodes']} AS score",
    )


def fit_factors(
    cells: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    weight: str,
    target: str,
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Estimate a `factor` for each left key and each right key by iterative proportional fitting.

    The factors are fitted so that, for every key, the sum of weight * left factor * right factor matches the
    sum of `target`. Right factors start at 1; each iteration updates the left factors and then the right ones.
    Keys must be integer ids, and weights and targets must be positive.
    """
    directed = _directed_edges(cells, left, right, {"weight": weight, "target": target})
    update_expr = "sum(target) / sum(weight * value)"
    edges_to_left, edges_to_right = (
        directed.filter(f"receiver[0] = {side}") for side in (LEFT, RIGHT)
    )
    *steps, last_step = [edges_to_left, edges_to_right] * iterations
    left_nodes = materialize(
        _propagate(_aggregate_messages(edges_to_right, "1D"), steps, update_expr)
    )
    right_nodes = _propagate(left_nodes, [last_step], update_expr)

    def select_factors(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
        return nodes.selectExpr(
            *(f"node[{i}] AS {key}" for i, key in enumerate(keys, 1)), "value AS factor"
        )

    return select_factors(left_nodes, left), select_factors(right_nodes, right)


def _directed_edges(
    edges: DataFrame, left: Sequence[str], right: Sequence[str], attrs: dict[str, str]
) -> DataFrame:
    """Emit every edge in both directions, assigning each to one of its source node's salt buckets."""
    endpoints = (_node_id(LEFT, left), _node_id(RIGHT, right))
    directions = explode_rows(
        {"node": src, "receiver": dst} for src, dst in (endpoints, endpoints[::-1])
    )
    attr_cols = (
        F.col(column).cast("double").alias(name) for name, column in attrs.items()
    )
    directed = materialize(edges.select(directions, *attr_cols))
    hubs, metrics = materialize_with(
        directed.groupBy("node").agg(_salt_count()).filter("lanes > 1"),
        {"hubs": F.count("*")},
    )
    if metrics["hubs"]:
        salt = F.expr("pmod(xxhash64(receiver), coalesce(lanes, 1))")
        directed = materialize(
            directed.join(hubs, "node", "left").withColumn("lane", salt).drop("lanes")
        )
    else:
        directed = directed.withColumn("lane", F.lit(0))
    # Spark would infer this filter for only some steps, which would prevent shuffle reuse across them.
    return directed.filter("node IS NOT NULL AND receiver IS NOT NULL")


def _propagate(
    nodes: DataFrame, steps: Sequence[DataFrame], update_expr: str
) -> DataFrame:
    """Send node values along each step's edges in turn. `update_expr` aggregates a node's incoming messages."""
    for step, edges in enumerate(steps):
        if step and step % STEPS_PER_WRITE == 0:
            nodes = materialize(nodes)
        messages = nodes.selectExpr(
            "node", "value", "explode(sequence(0, lanes - 1)) AS lane"
        )
        nodes = _aggregate_messages(messages.join(edges, ["node", "lane"]), update_expr)
    return nodes


def _aggregate_messages(edges: DataFrame, value_expr: str) -> DataFrame:
    # Edges are symmetric, so a node's in-degree also gives the salt bucket count for its outgoing edges.
    return edges.groupBy(F.expr("receiver AS node")).agg(
        F.expr(f"{value_expr} AS value"),
        F.expr("sum(weight) AS strength"),
        _salt_count(),
    )


def _salt_count() -> Column:
    return F.expr(f"ceil(count(*) / {LINKS_PER_LANE}) AS lanes")


def _node_id(side: int, keys: Sequence[str]) -> Column:
    return F.array(F.lit(side), *keys).cast("array<bigint>")
