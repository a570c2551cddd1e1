"""Exact top-N set similarity search that avoids a self-join on high-frequency items."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.operators.overlap_tiles import top_overlaps_in_tiles
from coachyard.operators.ranking import top_n_per_group
from coachyard.sources.scratch import materialize, materialize_with

# An item in more sets than this is hot. All other items are cold.
HOT_ITEM_THRESHOLD = 32
# A set's prefix (`head`) is this many of its most frequent hot items. Every non-empty subset of it is indexed.
INDEXED_ITEMS = 6
# Sets with hot items beyond the prefix are compared in tiles of about this many memberships.
TILE_MEMBERSHIPS = 50_000


def top_overlaps(
    memberships: DataFrame,
    top_n: int,
    hot_threshold: int = HOT_ITEM_THRESHOLD,
    indexed_items: int = INDEXED_ITEMS,
) -> DataFrame:
    """Return each set's `top_n` nearest neighbours by Jaccard similarity, breaking ties by smaller id.

    `memberships` has a bigint set id and an item column, with no duplicates. The result has `id`, `position`,
    `other`, `shared` and `overlap`. The last two arguments only affect performance; `indexed_items` must be >= 1.

    The self-join uses cold items only, which yields at most `hot_threshold` pairs per membership.
    Neighbours that share only hot items are found by `_hot_item_candidates`, so the result is exact.
    """
    memberships = materialize(memberships.toDF("id", "item"))
    sizes = materialize(memberships.groupBy("id").agg(F.count("*").alias("size")))
    hot_items = memberships.groupBy("item").count().filter(f"count > {hot_threshold}")
    hot_items, metrics = materialize_with(
        hot_items.withColumn("number", F.monotonically_increasing_id()),
        {"items": F.count("*")},
    )
    cold_rows = (
        materialize(memberships.join(hot_items, "item", "left_anti"))
        if metrics["items"]
        else memberships
    )
    pairs = (
        cold_rows.join(cold_rows.withColumnRenamed("id", "other"), "item")
        .filter("id != other")
        .groupBy("id", "other")
        .agg(F.count("*").alias("shared"))
    )
    if metrics["items"]:
        hot_rows = materialize(
            memberships.join(hot_items, "item").selectExpr(
                "id", "number AS item", "count AS crowd"
            )
        )
        profiles = _hot_item_profiles(hot_rows, sizes)
        candidates = _hot_item_candidates(hot_rows, profiles, top_n + 1, indexed_items)
        pairs = _add_hot_item_overlap(
            pairs.union(candidates.withColumn("shared", F.lit(0))), hot_rows, profiles
        )

    scored = (
        pairs.join(sizes, "id")
        .join(sizes.toDF("other", "other_size"), "other")
        .selectExpr(
            "id", "other", "shared", "shared / (size + other_size - shared) AS overlap"
        )
    )
    top_matches = top_n_per_group(scored, ["id"], [F.desc("overlap"), "other"], top_n)
    return top_matches.select("id", "position", "other", "shared", "overlap")


def _hot_item_profiles(hot_rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint (`profile`) and a count (`width`) of each set's hot items."""
    fingerprint = F.expr(
        "struct(bit_xor(xxhash64(1, item)) AS a, bit_xor(xxhash64(2, item)) AS b)"
    )
    profiles = hot_rows.groupBy("id").agg(
        fingerprint.alias("profile"), F.count("*").alias("width")
    )
    return materialize(profiles.join(sizes, "id"))


def _hot_item_candidates(
    hot_rows: DataFrame, profiles: DataFrame, limit: int, indexed_items: int
) -> DataFrame:
    """Generate candidate pairs (`id`, `other`) covering every top match that shares only hot items.

    Among the sets that share at least some given items with a set, a smaller one is more similar to it than a
    larger one that shares just those. So only the `limit` smallest are needed, one of which may be the set
    itself. The search runs once per profile and applies to all sets with that profile.
    """
    smallest_sets = materialize(
        _smallest_sets_per_group(
            profiles.withColumnRenamed("id", "other"), ["profile"], limit
        )
    )
    representatives = smallest_sets.filter("position = 1").selectExpr(
        "other AS id", "profile"
    )
    items = hot_rows.join(representatives, "id")
    prefixes = materialize(
        top_n_per_group(items, ["profile"], [F.desc("crowd"), "item"], indexed_items)
        .groupBy("profile")
        .agg(F.sort_array(F.collect_list("item")).alias("head"))
    )
    indexed = profiles.join(
        materialize(_candidates_from_index(prefixes, smallest_sets, limit).distinct()),
        "profile",
    )
    tiled = profiles.join(
        materialize(_candidates_from_tiles(hot_rows, profiles, prefixes, limit)),
        ["profile", "size"],
    )
    return (
        indexed.select("id", "other")
        .union(tiled.select("id", "other"))
        .filter("id != other")
    )


def _candidates_from_index(
    prefixes: DataFrame, smallest_sets: DataFrame, limit: int
) -> DataFrame:
    """Find each profile's candidates among the sets whose shared items all lie in both prefixes."""
    masks = prefixes.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(head)) - 1)) AS mask"
    )
    combinations = masks.selectExpr(
        "profile",
        "filter(head, (item, place) -> getbit(mask, place) = 1) AS combination",
    )
    index = _smallest_sets_per_group(
        combinations.join(smallest_sets, "profile"), ["combination"], limit
    ).select("combination", "other")
    return combinations.join(materialize(index), "combination").select(
        "profile", "other"
    )


def _candidates_from_tiles(
    hot_rows: DataFrame, profiles: DataFrame, prefixes: DataFrame, limit: int
) -> DataFrame:
    """Find the top candidates per `profile` and `size` among sets sharing an item outside at least one prefix.

    Joins tiles rather than individual sets, and each task keeps only a set's top `limit` matches per tile. The
    most frequent items overall are in the prefix of every profile that has them, so they produce no tile pairs.
    """
    candidate_sets = top_n_per_group(profiles, ["profile", "size"], ["id"], limit).join(
        prefixes, "profile"
    )
    candidate_sets, metrics = materialize_with(
        candidate_sets, {"memberships": F.sum(F.col("width") + F.size("head"))}
    )
    tile = F.pmod(
        F.xxhash64("id"), F.lit(metrics["memberships"] // TILE_MEMBERSHIPS + 1)
    ).alias("tile")
    postings = materialize(
        hot_rows.join(candidate_sets, "id")
        .groupBy("item", tile)
        .agg(
            F.collect_list(F.struct("id", "size", "head")),
            F.expr("every(array_contains(head, item))"),
        )
        .toDF("item", "tile", "seekers", "in_heads")
    )
    other_postings = postings.toDF("item", "other_tile", "others", "in_other_heads")
    tile_pairs = postings.filter("NOT in_heads").join(other_postings, "item")
    tile_pairs = tile_pairs.union(
        postings.filter("in_heads").join(
            other_postings.filter("NOT in_other_heads"), "item"
        )
    )

    def compare_tiles(tiles: pa.Table) -> pa.Table:
        return top_overlaps_in_tiles(tiles, limit)

    scored = tile_pairs.groupBy("tile", "other_tile").applyInArrow(
        compare_tiles, "id bigint, other bigint, overlap double"
    )
    top_matches = top_n_per_group(
        scored, ["id"], [F.desc("overlap"), "other"], limit
    ).drop("position")
    return top_matches.join(candidate_sets.filter("position = 1"), "id").select(
        "profile", "size", "other"
    )


def _smallest_sets_per_group(
    sets: DataFrame, group_cols: list[str], limit: int
) -> DataFrame:
    return top_n_per_group(sets, group_cols, ["size", "other"], limit)


def _add_hot_item_overlap(
    pairs: DataFrame, hot_rows: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add each pair's common hot items to its `shared` count, probing with the set that has fewer hot items."""
    pairs = materialize(
        pairs.groupBy("id", "other").agg(F.sum("shared").alias("shared"))
    )
    hot_counts = profiles.select("id", "width")
    hot_matches = (
        pairs.join(hot_counts, "id")
        .join(hot_counts.toDF("other", "other_width"), "other")
        .selectExpr(
            "id",
            "other",
            "IF(width <= other_width, id, other) AS narrower",
            "IF(width <= other_width, other, id) AS wider",
        )
        .join(hot_rows.withColumnRenamed("id", "narrower"), "narrower")
        .join(hot_rows.withColumnRenamed("id", "wider"), ["wider", "item"], "left_semi")
        .selectExpr("id", "other", "1L AS shared")
    )
    return (
        pairs.union(hot_matches)
        .groupBy("id", "other")
        .agg(F.sum("shared").alias("shared"))
    )
