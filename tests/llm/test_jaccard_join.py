from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm.jaccard_join import (
    SHARD_TOKENS,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from coachyard.llm.set_trie import SetTrie
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    make_corpus,
    ascii_lower,
    make_numbered_text,
    spaced_words,
)
from tests.support import sort_nulls_first, collect_sorted_rows

SETS = st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=12)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = spaced_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def groups_by_brute_force(
    docs: list[tuple], width: int, threshold: float
) -> list[tuple]:
    shingle_sets, labels = [shingles(text, width) for _, text in docs], list(
        range(len(docs))
    )
    for i, j in combinations(range(len(docs)), 2):
        if (
            labels[i] != labels[j]
            and jaccard_similarity(shingle_sets[i], shingle_sets[j]) >= threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), label in zip(docs, labels)
            if label == group_label and doc_id is not None
        ]
        for group_label in labels
    ]
    min_ids = [min(doc_ids, default=None) for doc_ids in member_ids]
    return sort_nulls_first(
        zip((doc_id for doc_id, _ in docs), map(len, shingle_sets), min_ids)
    )


def make_near_duplicates(
    seed: int, vocab_size: int, length: int
) -> list[tuple[int, str]]:
    """Generate documents, mostly by editing a few words of an earlier one, so many pairs fall near any threshold."""
    rng, texts = Random(seed), []
    for _ in range(150):
        is_copy = texts and rng.random() < 0.85
        random_words = [f"w{rng.randrange(vocab_size)}" for _ in range(length)]
        words = list(rng.choice(texts)) if is_copy else random_words
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = [
                f"w{rng.randrange(vocab_size)}"
            ]
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]))
@settings(deadline=None, database=None)
def test_trie_similarity_search_matches_brute_force(
    indexed_sets, probe_sets, threshold
):
    indexed_arrays, probe_arrays = (
        [np.array(sorted(tokens)) for tokens in sets]
        for sets in (indexed_sets, probe_sets)
    )
    trie = SetTrie(indexed_arrays, np.array(list(map(len, indexed_sets))), 8)
    matches = trie.similar(
        probe_arrays, np.array(list(map(len, probe_sets))), threshold
    )
    assert sorted(
        (set_id, *pair)
        for set_id, probe_ids, overlaps in matches
        for pair in zip(probe_ids, overlaps)
    ) == [
        (set_id, probe_id, len(left & right))
        for set_id, left in enumerate(indexed_sets)
        for probe_id, right in enumerate(probe_sets)
        if Fraction(len(left & right), len(left | right)) >= threshold
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "shard_tokens", "different_words", "length"),
    [(5, 0.75, 150, 1000, 60), (1, 0.7, SHARD_TOKENS, 30, 12)],
)
def test_groups_match_brute_force(
    spark, width, threshold, shard_tokens, different_words, length
):
    docs = make_near_duplicates(width, different_words, length) + EDGE_CASE_DOCS
    docs += [docs[0], (1001, "Few  words"), (1002, "few\nWORDS"), (1003, "no id")]
    docs += [(1004, "É"), (1005, "é"), (1006, None)]
    # Sharing three of four shingles puts a pair exactly at the default threshold.
    docs += [
        (1007, make_numbered_text("t", 7)),
        (1008, make_numbered_text("t", 8)),
        (1009, make_numbered_text("u", 6)),
        (1010, make_numbered_text("u", 7)),
    ]
    docs += [
        (1011, make_numbered_text("long", 40_000)),
        (1012, make_numbered_text("long", 50_000)),
    ]
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, docs), width, threshold, shard_tokens
    )
    assert collect_sorted_rows(groups_df) == groups_by_brute_force(
        docs, width, threshold
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    docs = sorted(make_near_duplicates(7, 1000, 60))
    min_id_by_text = {text: doc_id for doc_id, text in reversed(docs)}
    shingle_sets = sorted(
        (doc_id, shingles(text, 5)) for text, doc_id in min_id_by_text.items()
    )
    scored_pairs = [
        (left_id, right_id, jaccard_similarity(left, right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_corpus(spark, docs), shard_tokens=300
    )
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in scored_pairs if pair[2] >= 0.75
    ]
    assert collect_sorted_rows(members_df) == [
        (doc_id, min_id_by_text[text]) for doc_id, text in docs
    ]


def test_keeps_one_document_per_group(spark):
    text = make_numbered_text("w", 80)
    expected_docs = [
        (2, text + " end"),
        (7, make_numbered_text("v", 80)),
        *EDGE_CASE_DOCS,
    ]
    docs = [
        *expected_docs,
        expected_docs[0],
        (None, text),
        (3, text),
        *((i, f"{text} {i}") for i in range(10, 400)),
    ]
    deduped_df = drop_near_duplicates(make_corpus(spark, docs), shard_tokens=4000)
    assert collect_sorted_rows(deduped_df) == sort_nulls_first(
        (*doc, *CONFLICTING_COLUMNS) for doc in expected_docs
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()
