from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from coachyard.llm import ball_tree
from coachyard.llm.vector_search import top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def vectors(spark, rows: list[tuple], element_type: pa.DataType = pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return result


@pytest.mark.parametrize("largest", [2, 10**9])
def test_top_k_matches_brute_force_with_ties_and_large_scores(spark, largest):
    rng = Random(largest)
    ids = rng.sample(range(5000), 700)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(4)]) for vec_id in ids
    ]
    rows += [
        (vec_id, [largest] * 3 + [largest - vec_id % 2]) for vec_id in range(5000, 5200)
    ] + [(-1, [0] * 4)]
    queries = rows[::30]
    size_options = {"shard_rows": 60, "block_rows": 9, "leaf_rows": 7}
    result_df = top_inner_products(
        vectors(spark, rows), vectors(spark, queries), 5, **size_options
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, queries, 5)


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [2.0]), (2, [2.0]), (3, []), (4, [0.25] * 5000)]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = vectors(spark, valid_rows + invalid_rows, pa.float32())
    assert collect_sorted_rows(top_inner_products(df, df)) == brute_force_top_k(
        valid_rows, [valid_rows[0], *valid_rows[2:]], 10
    )


def test_empty_tables(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert top_inner_products(non_empty_df, empty_df).isEmpty()
    assert top_inner_products(empty_df, non_empty_df).isEmpty()


def test_prunes_most_leaves_for_clustered_vectors_and_all_below_shared_threshold(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(16, 8)), 256, axis=0) + rng.normal(
        scale=0.01, size=(4096, 8)
    )
    tree = ball_tree.build_tree(np.arange(4096), points, leaf_rows=16)
    leaf_visits = []
    exact_scores = ball_tree._exact_scores
    monkeypatch.setattr(
        ball_tree,
        "_exact_scores",
        lambda *args: leaf_visits.append(1) or exact_scores(*args),
    )
    _, ids, _ = ball_tree.search_tree(
        tree, np.array([-1]), points[:1], 3, np.array([-np.inf]), True
    )
    assert ids.tolist() == np.argsort(-points @ points[0])[:3].tolist()
    assert len(leaf_visits) < 256 / 4
    leaf_visits.clear()
    ball_tree.search_tree(tree, np.array([-1]), points[:1], 3, np.array([1000.0]), True)
    assert not leaf_visits
