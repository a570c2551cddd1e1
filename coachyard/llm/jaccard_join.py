"""Exact Jaccard similarity self-join on word shingles, using one prefix trie per shard.

Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold. Identical texts map
to one set. Similar sets must share a token in their prefixes (their rarest tokens), so sets are partitioned by a
common neighbour into size-bounded shards, and each set probes only the shards containing one of its prefix tokens.

Grouping documents does not require every link. Each shard is first self-joined to form local components, and a
set then probes another shard only for tokens shared by different components. A large cluster of near duplicates
therefore takes linear time, and no link that would merge two components is missed. A set that shares its prefix
with such a cluster without belonging to it must probe all of the cluster's shards.

Null texts and texts without words have an empty shingle set and never match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.llm.columns import pack_passthrough_columns
from coachyard.llm.key_filter import split_by_keys
from coachyard.llm.scratch import store, materialize_result, materialize_results
from coachyard.llm.set_trie import SetTrie
from coachyard.llm.shingle_sets import (
    build_ordered_sets,
    profile_texts,
    find_candidate_texts,
    text_digest,
)
from coachyard.operators.components import label_components

SHINGLE_WORDS = 5
THRESHOLD = 0.75
SHARD_TOKENS = 100_000

# Fixed cost added to each set's token count when sizing shards, so that many tiny sets cannot overload a shard.
_SET_OVERHEAD = 32
_LINK_SCHEMA = pa.schema(
    {"left": pa.int64(), "right": pa.int64(), "similarity": pa.float64()}
)
_LinkBuilder = Callable[[pa.Table, Fraction], pa.Table]


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return each input row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    Duplicate rows get identical results. Rows are linked only by text, never by a shared id. `component_id` is
    null only if every id in the component is null. Other columns are ignored.
    """

    def assign_component_ids() -> DataFrame:
        members = _SimilarityJoin(
            docs, width, threshold, shard_tokens
        ).grouped_members()
        group_stats = members.filter("size > 0").groupBy("group")
        group_stats = group_stats.agg(
            F.min("doc_id").alias("lowest"), F.count("*").alias("rows")
        )
        labelled = members.join(store(group_stats.filter("rows > 1")), "group", "left")
        return labelled.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(lowest, doc_id) AS component_id"
        )

    return materialize_result(docs.sparkSession, assign_component_ids)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return the row with the smallest id (nulls last) from each group of near duplicates, unchanged.

    Each document without words forms its own group. Rows with the same id and text are deduplicated.
    """

    def mark_representatives() -> DataFrame:
        members = _SimilarityJoin(
            docs, width, threshold, shard_tokens
        ).grouped_members()
        members = members.withColumn(
            "group", F.expr("struct(group, IF(size = 0, doc_id, NULL) AS wordless_id)")
        )
        key = F.struct("doc_id", "digest")
        first_key = F.min_by(key, F.struct(F.isnull("doc_id"), key)).alias("first")
        duplicate_groups = store(
            members.groupBy("group")
            .agg(first_key, F.count("*").alias("rows"))
            .filter("rows > 1")
        )
        return (
            members.join(duplicate_groups, "group")
            .select(key.alias("key"), (key == F.col("first")).alias("stays"))
            .distinct()
        )

    keep_flags = materialize_result(docs.sparkSession, mark_representatives)
    rows = docs.select(
        pack_passthrough_columns(docs),
        F.struct("doc_id", text_digest().alias("digest")).alias("key"),
    )
    candidates, unique_rows = split_by_keys(rows, keep_flags, "key")
    deduplicated = candidates.dropDuplicates(["key"]).join(
        keep_flags.filter("NOT stays"), "key", "left_anti"
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to their representatives.

    Each text is represented by its smallest document id. The first result has `left_id`, `right_id` and `similarity`,
    once per pair with the smaller id on the left. The second has `doc_id` and `representative_id` per input row.
    """
    similarity_join = _SimilarityJoin(docs, width, threshold, shard_tokens)
    representatives = store(
        similarity_join.members.groupBy("digest").agg(
            F.min("doc_id").alias("representative_id")
        )
    )
    id_lookup = (
        similarity_join.sets.select("set_id", "digest")
        .join(representatives, "digest")
        .drop("digest")
    )
    pairs = (
        similarity_join.all_links()
        .join(id_lookup.toDF("left", "one"), "left")
        .join(id_lookup.toDF("right", "other"), "right")
    )
    ids = F.array_sort(F.array("one", "other"))
    return (
        pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"),
        similarity_join.members.join(representatives, "digest").select(
            "doc_id", "representative_id"
        ),
    )


class _SimilarityJoin:
    """Sharded self-join that holds the corpus `members`, the candidate `sets` and their shard assignments."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, shard_tokens: int
    ):
        if width < 1 or not 0 < threshold <= 1 or shard_tokens < 1:
            raise ValueError(
                "width and shard_tokens must be positive, and the threshold above 0 and at most 1"
            )
        self._spark = docs.sparkSession
        self._shard_tokens = shard_tokens
        self._threshold = Fraction(threshold).limit_denominator(10_000)

        def prefilter_texts() -> list[DataFrame]:
            profiles = store(profile_texts(docs, width, self._threshold))
            return [
                profiles.drop("head"),
                find_candidate_texts(profiles, self._threshold),
            ]

        self.members, candidates = materialize_results(self._spark, prefilter_texts)
        self.sets = build_ordered_sets(docs, candidates, width, self._threshold)
        self._placed = self._deal_into_shards()

    def grouped_members(self) -> DataFrame:
        """Return the members with a `group` column identifying their connected component."""
        groups = materialize_result(self._spark, self._connect)
        return self.members.join(groups, "digest", "left").withColumn(
            "group", F.coalesce("group", "digest")
        )

    def all_links(self) -> DataFrame:
        """Return each pair of similar sets exactly once."""
        postings = _build_postings(self._placed)
        token_shards = store(postings.select("token", "shard").distinct())
        probe_targets = (
            postings.select("token", "set_id")
            .join(token_shards, "token")
            .select("shard", "set_id")
            .distinct()
        )
        return store(self._probe(store(probe_targets), _find_all_links))

    def _deal_into_shards(self) -> DataFrame:
        """Add `prefix`, `shard` and `second_shard` to each set. The shards differ only if an oversized `home` is salted."""
        oversized_homes = (
            self.sets.groupBy("home")
            .agg(self._shards_needed().alias("parts"))
            .filter("parts > 1")
        )
        shard_columns = {
            name: F.xxhash64("home", F.pmod(F.xxhash64("set_id", F.lit(name)), "parts"))
            for name in ("shard", "second_shard")
        }
        sharded_sets = self.sets.join(
            store(oversized_homes), "home", "left"
        ).withColumns(shard_columns)
        return sharded_sets.withColumn(
            "prefix", F.slice("tokens", 1, F.col("prefix_length"))
        )

    def _shards_needed(self) -> Column:
        return F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / self._shard_tokens)

    def _connect(self) -> DataFrame:
        # Replicating sets to a second shard connects a large cluster across its shards.
        local_sets = self._placed.withColumn(
            "shard", F.explode(F.array_distinct(F.array("shard", "second_shard")))
        )
        local_sets = local_sets.withColumns(
            {"resides": F.lit(True), "probes": F.lit(True)}
        )
        local_links = self._join_in_trees(
            local_sets, ["shard"], _find_star_links
        ).select("left", "right")
        labelled_sets = label_components(
            self._placed.select("set_id", "digest", "shard", "prefix"),
            "set_id",
            local_links,
        )
        labelled_sets = store(labelled_sets.withColumnRenamed("component", "family"))

        # Of the components sharing a token, the one with the highest per-shard count does not probe; the others do.
        postings = _build_postings(labelled_sets)
        posting_counts = store(postings.groupBy("token", "shard", "family").count())
        component_bounds = F.min("family").alias("first_family"), F.max("family").alias(
            "last_family"
        )
        largest_components = posting_counts.groupBy("token").agg(
            F.max_by("family", "count").alias("largest"), *component_bounds
        )
        largest_components = store(
            largest_components.filter("first_family != last_family").select(
                "token", "largest"
            )
        )
        probe_postings = postings.join(largest_components, "token").filter(
            "family != largest"
        )
        probe_postings = store(probe_postings.select("token", "set_id", "family"))
        token_shards = posting_counts.join(
            largest_components, "token", "left_semi"
        ).groupBy("token", "shard")
        token_shards = store(token_shards.agg(*component_bounds))
        probe_targets = probe_postings.join(token_shards, "token").filter(
            "family != first_family OR family != last_family"
        )
        cross_shard_links = store(
            self._probe(
                store(probe_targets.select("shard", "set_id").distinct()),
                _find_star_links,
            )
        )

        component_lookup = labelled_sets.select("set_id", "family")
        component_links = cross_shard_links.join(
            component_lookup.toDF("left", "one"), "left"
        ).join(component_lookup.toDF("right", "other"), "right")
        groups = label_components(
            labelled_sets.select("digest", "family"),
            "family",
            component_links.select("one", "other"),
        )
        return groups.select("digest", F.unhex(F.hex("component")).alias("group"))

    def _probe(self, probe_targets: DataFrame, build_links: _LinkBuilder) -> DataFrame:
        """Return the links between each shard and its probe sets. Hot shards are replicated and probes salted by `lane`."""
        probes_by_shard = probe_targets.join(
            self.sets.select("set_id", "size"), "set_id"
        ).groupBy("shard")
        salt_counts = store(probes_by_shard.agg(self._shards_needed().alias("lanes")))
        probe_side = probe_targets.join(salt_counts, "shard").selectExpr(
            "set_id",
            "shard",
            "pmod(xxhash64(set_id), lanes) AS lane",
            "false AS resides",
        )
        build_side = self._placed.join(salt_counts, "shard").selectExpr(
            "set_id",
            "shard",
            "explode(sequence(0, lanes - 1)) AS lane",
            "true AS resides",
        )
        assignments = store(probe_side.union(build_side)).withColumn(
            "probes", ~F.col("resides")
        )
        sets, _ = split_by_keys(self.sets, assignments, "set_id")
        return self._join_in_trees(
            sets.join(assignments, "set_id"), ["shard", "lane"], build_links
        )

    def _join_in_trees(
        self, sets: DataFrame, keys: list[str], build_links: _LinkBuilder
    ) -> DataFrame:
        threshold = self._threshold

        def join_group(group: pa.Table) -> pa.Table:
            return build_links(group, threshold)

        groups = sets.select(
            *keys, "set_id", "size", "tokens", "counts", "resides", "probes"
        ).groupBy(keys)
        return groups.applyInArrow(
            join_group, "left long, right long, similarity double"
        )


def _build_postings(sets: DataFrame) -> DataFrame:
    return (
        sets.drop("tokens", "counts")
        .withColumn("token", F.explode("prefix"))
        .drop("prefix")
    )


def _find_all_links(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the links from probe sets to build-side sets with greater ids."""
    ids = group["set_id"].to_numpy()
    sizes = group["size"].to_numpy()
    links = [_LINK_SCHEMA.empty_table()]
    for build_row, probe_rows, overlaps in _iter_matches(group, threshold):
        similarity = overlaps / (sizes[probe_rows] + sizes[build_row] - overlaps)
        matches = pa.table(
            [ids[probe_rows], np.full(len(probe_rows), ids[build_row]), similarity],
            schema=_LINK_SCHEMA,
        )
        links.append(matches.filter(ids[probe_rows] < ids[build_row]))
    return pa.concat_tables(links)


def _find_star_links(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each set to the smallest id in its connected component, to avoid emitting every matching pair."""
    ids = group["set_id"].to_numpy()
    component_ids = ids.copy()
    for build_row, probe_rows, _ in _iter_matches(group, threshold):
        if (component_ids[probe_rows] != component_ids[build_row]).any():
            ids_to_merge = np.append(
                component_ids[probe_rows], component_ids[build_row]
            )
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table(
        [ids, component_ids, pa.nulls(len(ids), pa.float64())], schema=_LINK_SCHEMA
    ).filter(ids != component_ids)


def _iter_matches(
    group: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    tokens, counts = (group[name].combine_chunks() for name in ("tokens", "counts"))
    _, first_indices, token_ids = np.unique(
        tokens.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    # Put the most frequent tokens first so that sets share as much of their trie paths as possible.
    ranks = np.argsort(
        np.argsort(counts.flatten().to_numpy()[first_indices], kind="stable")[::-1]
    )
    paths = [
        path[::-1]
        for path in np.split(ranks[token_ids], np.cumsum(tokens.value_lengths())[:-1])
    ]
    sizes = group["size"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(group[role].to_numpy()) for role in ("resides", "probes")
    )
    trie = SetTrie([paths[row] for row in build_rows], sizes[build_rows], len(ranks))
    for build_index, probe_indices, overlaps in trie.similar(
        [paths[row] for row in probe_rows], sizes[probe_rows], threshold
    ):
        yield build_rows[build_index], probe_rows[probe_indices], overlaps
