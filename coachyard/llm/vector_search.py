"""Exact top-k maximum inner product search, using branch and bound on one ball tree per shard.

The trees are built once and materialized. Queries are packed into blocks, and each task searches one block against
one tree at a time, so neither side is ever collected or held fully in memory. Shards are searched in waves of
increasing size. After each wave, every query's kth best score is passed to later shards as a pruning threshold, so
they return only rows that can still reach the top k.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from coachyard.llm.ball_tree import BallTree, build_tree, search_tree
from coachyard.llm.scratch import store, materialize_result
from coachyard.operators.ranking import top_n_per_group

SHARD_ROWS = 8192
BLOCK_ROWS = 2048
LEAF_ROWS = 256
_WAVE_GROWTH = 16


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return up to `k` top matches per query, with columns `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an array `embedding`; other columns are ignored. Ties are broken by
    ascending id. With `skip_own`, candidates with the same id as the query are excluded. Integer vectors produce
    exact long scores that saturate on overflow; other types produce doubles.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Candidates are not deduplicated. Queries are deduplicated by id, keeping the lexicographically
    smallest vector.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError("k and the numbers of rows must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    is_integer = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    numeric_type = "long" if is_integer else "double"

    def search_shards() -> DataFrame:
        shards = _filter_valid_vectors(vectors, numeric_type).mapInArrow(
            partial(_build_shards, shard_rows, leaf_rows), "tree binary"
        )
        shards = store(
            shards.withColumn("draw", F.pmod(F.xxhash64("tree"), F.lit(2**53)) / 2**53)
        )
        unique_queries = _filter_valid_vectors(queries, numeric_type).groupBy(
            F.col("vec_id").alias("query_id")
        )
        unique_queries = store(
            unique_queries.agg(F.min("embedding").alias("embedding"))
        )
        schema = f"query_id long, vec_id long, score {numeric_type}"
        top_k = vectors.sparkSession.createDataFrame(
            [], f"{schema}, position int"
        ).limit(0)
        for low, high in _iter_wave_ranges(shards.count()):
            thresholds = top_k.filter(F.col("position") == k).select(
                "query_id", F.col("score").cast("double").alias("floor")
            )
            queries_with_thresholds = unique_queries.join(
                thresholds, "query_id", "left"
            )
            blocks = store(
                queries_with_thresholds.mapInArrow(
                    partial(_pack_blocks, block_rows), "block binary"
                )
            )
            # The cross join is intentional: every query block must be searched against every shard in the wave.
            tiles = (
                shards.filter((F.col("draw") >= low) & (F.col("draw") < high))
                .select("tree")
                .crossJoin(blocks)
            )
            candidates = tiles.mapInArrow(
                partial(_search_tiles, k, skip_own), schema
            ).unionByName(top_k.drop("position"))
            top_k = store(
                top_n_per_group(
                    candidates, ["query_id"], [F.desc("score"), "vec_id"], k
                )
            )
        return top_k.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    return materialize_result(vectors.sparkSession, search_shards)


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    return df.filter(
        F.isnotnull("vec_id")
        & F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    )


def _iter_wave_ranges(n_shards: int) -> Iterator[tuple[float, float]]:
    """Yield `draw` ranges covering [0, 1), starting with a few shards and growing geometrically with each wave."""
    low, high = 0.0, 4 / max(n_shards, 1)
    while low < 1:
        yield low, high
        low, high = high, high * _WAVE_GROWTH


def _build_shards(
    shard_rows: int, leaf_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _slice_batches(batches, shard_rows):
        tree = build_tree(
            shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"]), leaf_rows
        )
        yield pa.record_batch({"tree": [_serialize_arrays(tree)]})


def _pack_blocks(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _slice_batches(batches, block_rows):
        arrays = (
            block["query_id"].to_numpy(),
            _to_matrix(block["embedding"]),
            block["floor"].fill_null(-np.inf).to_numpy(),
        )
        yield pa.record_batch({"block": [_serialize_arrays(arrays)]})


def _search_tiles(
    k: int, skip_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in _slice_batches(batches, 1):
        tree, (query_ids, queries, thresholds) = (
            _deserialize_arrays(tile[name][0].as_py()) for name in ("tree", "block")
        )
        query_indices, vec_ids, scores = search_tree(
            BallTree(*tree), query_ids, queries, k, thresholds, skip_own
        )
        yield pa.record_batch(
            {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
        )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype=values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(payload)) as arrays:
        return list(arrays.values())
