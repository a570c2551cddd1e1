"""Build shingle sets for a corpus, filter them to near-duplicate candidates and apply a global token order.

Text is split on ASCII whitespace and A-Z is lowercased. A text's set holds one token, a 64-bit hash, per distinct
shingle of `width` words. A shorter text produces a single token, and a text without words produces none.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.llm.batches import (
    Columns,
    build_list_array,
    select_doc_texts,
    with_computed_columns,
)
from coachyard.llm.columns import WHITESPACE_WORD_PATTERN
from coachyard.llm.key_filter import split_by_keys
from coachyard.llm.scratch import store, materialize_result
from coachyard.llm.words import Words, combine_hashes, hash_ngrams

# Extra fraction of each set that the candidate filter reads, beyond the fraction allowed to be unique to the set.
_SCREEN_MARGIN = Fraction(1, 10)


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of `text`, treating null as an empty string."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def max_missing_tokens(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's tokens that another set can lack and still meet `threshold`."""
    return F.call_function(
        "div",
        size * (threshold.denominator - threshold.numerator),
        F.lit(threshold.denominator),
    )


def profile_texts(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's `doc_id`, text `digest`, shingle set `size` and `head` (the set's smallest tokens)."""
    profile_batch = partial(
        _shingle_batch, width, min(1 - threshold + _SCREEN_MARGIN, Fraction(1))
    )
    texts = select_doc_texts(docs).withColumn("digest", text_digest())
    return with_computed_columns(
        texts, profile_batch, "size long, head array<long>", drop=["text"]
    )


def find_candidate_texts(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `digest` of every distinct text that may be a near duplicate of a different text.

    Given two similar sets, consider the one whose head ends at the smaller token. Each token in that head is either
    in the other head or missing from the other set, so only a few can be unique to it. The other head contains the
    same number of shared tokens. A single aggregation over the heads therefore prunes most of the corpus.
    """
    text_key = F.xxhash64("digest").alias("owner")
    token_owners = profiles.select(text_key, F.explode("head").alias("token")).groupBy(
        "token"
    )
    token_owners = token_owners.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    singleton_counts = (
        token_owners.filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    texts = profiles.filter("size > 0").groupBy(text_key)
    texts = texts.agg(
        F.collect_set("digest").alias("digests"), F.max("size").alias("size")
    )
    # Head lengths are rounded up, which can add one token. Texts whose 64-bit keys collide bypass the filter.
    is_candidate = (
        F.coalesce("private", F.lit(0))
        <= max_missing_tokens(F.col("size"), threshold) + 1
    ) | (F.size("digests") > 1)
    return (
        texts.join(singleton_counts, "owner", "left")
        .filter(is_candidate)
        .select(F.explode("digests").alias("digest"))
    )


def build_ordered_sets(
    docs: DataFrame, digests: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return `digest`, a generated `set_id`, `size`, `tokens` and their `counts` for each distinct text in `digests`.

    Tokens are sorted by ascending frequency, then by value. Tokens unique to one set are dropped, as are sets with
    too many of them. A similar set must contain one of the first `prefix_length` tokens. `home` is the lowest
    `set_id` containing any of those tokens, and is usually the same across a cluster of near duplicates.
    """

    def order_by_frequency() -> DataFrame:
        texts, _ = split_by_keys(
            select_doc_texts(docs).select(text_digest().alias("digest"), "text"),
            digests,
            "digest",
        )
        texts = texts.dropDuplicates(["digest"]).join(digests, "digest", "left_semi")
        sets = with_computed_columns(
            texts,
            partial(_shingle_batch, width, Fraction(1)),
            "size long, tokens array<long>",
            ["text"],
        )
        sets = store(sets.withColumn("set_id", F.monotonically_increasing_id()))
        postings = sets.select("set_id", F.explode("tokens").alias("token"))
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("count"), F.min("set_id").alias("leader")
        )
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("count", "token", "leader"))
        ).alias("entries")
        entries = (
            postings.join(store(token_stats.filter("count > 1")), "token")
            .groupBy("set_id")
            .agg(sorted_entries)
        )
        prefix_length = (
            max_missing_tokens(F.col("size"), threshold)
            + 1
            - (F.col("size") - F.size("entries"))
        )
        ordered_sets = (
            sets.drop("tokens")
            .join(entries, "set_id")
            .withColumn("prefix_length", prefix_length.cast("int"))
        )
        return ordered_sets.filter("prefix_length > 0").selectExpr(
            *(
                "digest",
                "set_id",
                "size",
                "entries.token AS tokens",
                "entries.count AS counts",
                "prefix_length",
            ),
            "array_min(slice(entries.leader, 1, prefix_length)) AS home",
        )

    return materialize_result(docs.sparkSession, order_by_frequency)


def _shingle_batch(width: int, share: Fraction, batch: pa.RecordBatch) -> Columns:
    """Return each text's distinct token count and its `ceil(share * count)` smallest tokens."""
    words = Words(batch["text"], WHITESPACE_WORD_PATTERN, fold=True)
    hashes = words.hashes()
    tokens = hash_ngrams(
        np.concatenate([hashes, np.zeros(width - 1, dtype=np.uint64)]), width
    ).copy()
    for length in range(1, width):
        starts = words.first[:-1][words.counts == length]
        short_text_hashes = hash_ngrams(
            hashes[starts[:, None] + np.arange(length)], length
        )
        tokens[starts] = combine_hashes(short_text_hashes[:, 0], np.uint64(length))
    row_indices = words.owners()
    is_complete = words.remaining() >= np.minimum(words.counts, width)[row_indices]
    tokens = tokens[is_complete].view(np.int64)
    row_indices = row_indices[is_complete]
    for row_tokens in np.split(
        tokens, np.searchsorted(row_indices, np.arange(1, len(batch)))
    ):
        row_tokens.sort()
    is_first_occurrence = np.ones(len(tokens), dtype=bool)
    is_first_occurrence[1:] = (tokens[1:] != tokens[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    tokens = tokens[is_first_occurrence]
    row_indices = row_indices[is_first_occurrence]
    sizes = np.bincount(row_indices, minlength=len(batch))
    head_lengths = -(-sizes * share.numerator // share.denominator)
    in_head = (
        np.arange(len(tokens)) < (np.cumsum(sizes) - sizes + head_lengths)[row_indices]
    )
    return [sizes, build_list_array(row_indices[in_head], tokens[in_head], len(batch))]
