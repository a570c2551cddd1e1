from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from coachyard.llm.mixing import mix_sources, plan_mix
from tests.llm.support import make_corpus
from tests.support import sort_nulls_first, collect_sorted_rows

DOC_SCHEMA = "doc_id bigint, source string, text string"


def test_targets_follow_weights_and_redistribute_excess_from_capped_sources(spark):
    source_sizes = {"B": 1000, "a": 10, "z": 150, "é": 40, None: 0}
    docs = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    docs += [(None, None, None), (9, "a", " \n")]
    plan_df = plan_mix(make_corpus(spark, docs, DOC_SCHEMA), [1, 2, 3])
    assert collect_sorted_rows(plan_df) == [
        (None, None, 0, 0, 0.0, 0),
        (0, "B", 1000, 1000, 600.0, 1),
        (1, "a", 10, 10, 30.0, 3),
        (2, "z", 150, 150, 450.0, 3),
        (3, "é", 40, 40, 120.0, 3),
        (4, None, 0, 0, 0.0, 0),
        (9, "a", 0, 10, 30.0, 0),
    ]


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = Random(3)
    sources = rng.choices(["hot", "hot", "b", "c", None], k=1500)
    docs = [
        (doc_id, source, "w " * rng.randrange(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    plan_rows = collect_sorted_rows(
        plan_mix(make_corpus(spark, docs, DOC_SCHEMA), [1, 2, 3], fan_in=12)
    )
    for source in ("hot", "b", "c", None):
        source_rows = [row for row in plan_rows if row[1] == source]
        _, _, _, source_size, target, _ = source_rows[0]
        assert (
            abs(sum(size * copies for _, _, size, _, _, copies in source_rows) - target)
            <= 39 / 2
        )
        assert {row[-1] for row in source_rows} == {
            int(target / source_size),
            int(target / source_size) + 1,
        }
    assert (
        collect_sorted_rows(
            plan_mix(
                make_corpus(spark, docs[::-1], DOC_SCHEMA).repartition(5),
                [1, 2, 3],
                fan_in=12,
            )
        )
        == plan_rows
    )


def test_sampling_is_not_biased_by_document_length(spark):
    docs = [
        (doc_id, "only", "w " * (50 if doc_id % 2 else 1)) for doc_id in range(6000)
    ]
    plan_df = plan_mix(
        make_corpus(spark, [*docs, (-1, "unlisted", "w")], DOC_SCHEMA),
        {"only": 1},
        share=0.3,
    )
    sample_counts = Counter(
        size
        for size, copies in collect_sorted_rows(plan_df, "size", "copies")
        if copies
    )
    assert sample_counts == pytest.approx({1: 900, 50: 900}, rel=0.1)


def test_upsampling_replicates_entire_rows(spark):
    long_text = "w " * 300_000
    docs = [
        (1, None, long_text),
        (2, "a", "x y"),
        (2, "a", "x y"),
        (None, "a", "z"),
        (3, "a", None),
        (4, "b", "left out"),
    ]
    mixed_df = mix_sources(
        make_corpus(spark, docs, DOC_SCHEMA), {None: 1, "a": 1}, share=5, max_copies=2
    )
    expected = [
        (*doc, copy_number, "unit", "copies")
        for doc in docs[:4]
        for copy_number in (1, 2)
    ]
    assert collect_sorted_rows(
        mixed_df, "doc_id", "source", "text", "copy", "unit", "copies"
    ) == sort_nulls_first(expected)


def test_empty_input(spark):
    assert mix_sources(make_corpus(spark, [], DOC_SCHEMA), [1]).isEmpty()
