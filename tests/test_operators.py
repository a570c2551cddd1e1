"""Test the operators against brute-force Python implementations, with and without broadcast joins."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise, permutations
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from coachyard.operators import propagation, similarity, timeline
from coachyard.operators.components import label_components
from coachyard.operators.frames import split_by_range
from coachyard.operators.quantiles import exact_percentiles
from coachyard.operators.ranking import with_position, with_rank
from coachyard.operators.sampling import sample_per_stratum
from coachyard.operators.similarity import top_overlaps
from coachyard.operators.spelling import EDIT_KEY, with_edit_keys
from coachyard.operators.timeline import (
    merge_intervals,
    peak_overlap,
    with_preceding_max,
)
from coachyard.operators.upsert import upsert
from tests.support import create_df, rows, collect_sorted_rows


@pytest.fixture(params=["spark", "spark_at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def random():
    return Random(7)


def minute(offset):
    return datetime(1969, 12, 30) + timedelta(minutes=offset)


@pytest.mark.parametrize("groups", [["key"], []])
def test_row_numbers_and_running_totals(session, random, groups):
    values = [
        (random.choice([0, 0, 1, 2]) if groups else 0, random.randint(-5, 5), id_)
        for id_ in range(200)
    ]
    expected = []
    for _, group_rows in groupby(sorted(values), lambda row: row[0]):
        group_rows = list(group_rows)
        amounts = [amount for _, amount, _ in group_rows]
        expected += [
            (*row, position, sum(amounts[:position]), sum(amounts))
            for position, row in enumerate(group_rows, 1)
        ]

    numbered_df = with_position(
        create_df(session, "key int, amount int, id int", values),
        groups,
        ["amount", "id"],
        "amount",
    )
    assert collect_sorted_rows(numbered_df) == expected


def test_ties_share_a_rank(session, random):
    scores = sorted(random.choice([0, 0, random.randint(-20, 20)]) for _ in range(100))
    ranked_df = with_rank(create_df(session, "score int", zip(scores)), "score")
    assert collect_sorted_rows(ranked_df) == [
        (score, 1 + sum(other > score for other in scores)) for score in scores
    ]


def test_exact_percentiles_use_nearest_rank(spark, random):
    groups = {
        size: sorted(random.randint(-3, 30) for _ in range(size))
        for size in (1, 2, 3, 4, 10, 20, 101)
    }
    values_df = create_df(
        spark,
        "key int, value int",
        [(key, value) for key, group in groups.items() for value in group],
    )
    assert collect_sorted_rows(
        exact_percentiles(values_df, ["key"], "value", {"a": 25, "b": 50, "c": 95})
    ) == [
        (size, size, *(group[ceil(size * p / 100) - 1] for p in (25, 50, 95)))
        for size, group in groups.items()
    ]


def test_upsert_overwrites_with_null_and_keeps_unmatched_rows(spark):
    existing_df = create_df(
        spark,
        "key int, id int, fixed int, changing int",
        [(1, 10, None, 1), (2, 20, 2, 2)],
    )
    incoming_df = create_df(
        spark, "key int, fixed int, changing int", [(1, 9, None), (3, 3, 3)]
    )
    assert collect_sorted_rows(
        upsert(existing_df, incoming_df, ["key"], ["changing"])
    ) == [
        (1, 10, None, None, "updated"),
        (2, 20, 2, 2, "kept"),
        (3, None, 3, 3, "inserted"),
    ]


def test_split_by_range_includes_every_row_once_and_keeps_equal_values_together(spark):
    values = [-(2**63), *[5] * 40, *range(60), 2**62 + 1, 2**63 - 1]
    splits = split_by_range(
        create_df(spark, "value bigint", zip(values)), F.col("value"), 4
    )
    splits = [collect_sorted_rows(split) for split in splits]
    assert len(splits) > 1
    assert [value for split in splits for (value,) in split] == sorted(values)
    assert all(lower[-1] < upper[0] for lower, upper in pairwise(splits))


def test_connected_components_handle_long_chains_and_hubs(session, random):
    ids = random.sample(range(-500, 500), 220)
    chain = ids[:150]
    star = ids[150:210]
    isolated = ids[210:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    expected = (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys(star, min(star))
        | dict(zip(isolated, isolated))
    )

    nodes = create_df(session, "id bigint", zip(ids))
    edges = create_df(session, "a bigint, b bigint", edges)
    assert collect_sorted_rows(label_components(nodes, "id", edges)) == sorted(
        expected.items()
    )


def test_strings_share_an_edit_key_iff_edit_distance_is_at_most_one(spark, random):
    alphabet = "ab🚌"
    texts = {
        "".join(random.choices(alphabet, k=random.randrange(6))) for _ in range(150)
    }
    keys = defaultdict(set)
    for text, *key in rows(
        with_edit_keys(create_df(spark, "text string", zip(texts)), "text"),
        "text",
        *EDIT_KEY,
    ):
        keys[text].add(tuple(key))

    for text in texts:
        positions = range(len(text) + 1)
        edits = {
            text[:i] + char + text[i + deleted :]
            for i in positions
            for char in ["", *alphabet]
            for deleted in (0, 1)
        }
        assert {other for other in texts if keys[text] & keys[other]} == edits & texts


def brute_force_top_overlaps(sets):
    candidates = defaultdict(list)
    for (id_, items), (other_id, other_items) in permutations(sets.items(), 2):
        if shared_count := len(items & other_items):
            candidates[id_].append(
                (-shared_count / len(items | other_items), other_id, shared_count)
            )
    return [
        (id_, rank, other_id, shared_count, -neg_jaccard)
        for id_ in sets
        for rank, (neg_jaccard, other_id, shared_count) in enumerate(
            sorted(candidates[id_])[:3], 1
        )
    ]


def create_memberships_df(spark, sets):
    return create_df(
        spark,
        "id bigint, item bigint",
        [(id_, item) for id_ in sets for item in sets[id_]],
    )


@pytest.mark.parametrize(
    ("crowd_size", "indexed_items"), [(1000, 8), (4, 8), (4, 2), (0, 3), (0, 1)]
)
def test_top_overlaps_are_exact_for_any_frequent_item_threshold(
    spark, random, monkeypatch, crowd_size, indexed_items
):
    monkeypatch.setattr(similarity, "TILE_MEMBERSHIPS", 30)
    item_weights = [1 / (item + 1) for item in range(60)]
    sets = {
        id_: set(random.choices(range(60), item_weights, k=random.randint(1, 7)))
        for id_ in range(70)
    }
    overlaps_df = top_overlaps(
        create_memberships_df(spark, sets), 3, crowd_size, indexed_items
    )
    assert collect_sorted_rows(overlaps_df) == brute_force_top_overlaps(sets)


def test_top_overlaps_are_exact_when_every_set_has_many_frequent_items(
    spark, random, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_MEMBERSHIPS", 3000)
    sets = {id_: set(random.sample(range(40), 12)) for id_ in range(500)}
    assert collect_sorted_rows(
        top_overlaps(create_memberships_df(spark, sets), 3)
    ) == brute_force_top_overlaps(sets)


@pytest.mark.parametrize("links_per_lane", [propagation.LINKS_PER_LANE, 3])
def test_page_rank_is_unaffected_by_splitting_high_degree_nodes(
    session, random, monkeypatch, links_per_lane
):
    monkeypatch.setattr(propagation, "LINKS_PER_LANE", links_per_lane)
    edges = Counter(
        (random.choice([0, 0, random.randrange(8)]), random.randrange(15))
        for _ in range(80)
    )
    graph = defaultdict(Counter)
    for (left, right), weight in edges.items():
        graph[0, left][1, right] = graph[1, right][0, left] = weight
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(7):
        contribs = {node: scores[node] / graph[node].total() for node in graph}
        scores = {
            n: 0.15 / len(graph)
            + 0.85 * sum(contribs[m] * weight for m, weight in graph[n].items())
            for n in graph
        }

    edges_df = create_df(
        session,
        "a bigint, b bigint, weight int",
        [(*edge, weight) for edge, weight in edges.items()],
    )
    result = rows(
        propagation.page_rank(edges_df, "a", "b", "weight", iterations=7, damping=0.85)
    )
    assert {(side, id_): score for side, id_, score in result} == pytest.approx(scores)


def test_fitted_factors_match_both_marginal_totals(spark, random, monkeypatch):
    monkeypatch.setattr(propagation, "LINKS_PER_LANE", 2)
    cells = [
        (a, b, random.randint(3, 9), random.randint(1, 50))
        for a in range(3)
        for b in range(5)
    ]
    cells_df = create_df(spark, "a bigint, b bigint, weight int, target int", cells)
    a_factors, b_factors = (
        dict(rows(df))
        for df in propagation.fit_factors(cells_df, ["a"], ["b"], "weight", "target", 6)
    )

    residuals = Counter()
    for a, b, weight, target in cells:
        residuals.update(
            dict.fromkeys(
                [("a", a), ("b", b)], weight * a_factors[a] * b_factors[b] - target
            )
        )
    assert max(map(abs, residuals.values())) < 1e-4


def test_peak_overlap_carries_open_intervals_across_days(session, random):
    starts = [(random.randrange(3), 120 * random.randrange(50)) for _ in range(90)]
    intervals = [
        (key, start, start + 120 * random.randint(1, 30)) for key, start in starts
    ]
    expected = []
    for key in range(3):
        open_counts = Counter(
            t
            for group, start, end in intervals
            if group == key
            for t in range(start, end)
        )
        first_peak = min(open_counts, key=lambda t: (-open_counts[t], t))
        expected.append(
            (key, open_counts[first_peak], minute(first_peak), 60 * open_counts.total())
        )

    interval_rows = [(key, minute(start), minute(end)) for key, start, end in intervals]
    intervals_df = create_df(
        session, "key int, opened timestamp_ntz, closed timestamp_ntz", interval_rows
    )
    assert (
        collect_sorted_rows(peak_overlap(intervals_df, ["key"], "opened", "closed"))
        == expected
    )


@pytest.mark.parametrize("count", [200, 400])
def test_peak_overlap_scales_partitions_with_input_and_aggregates_only_after_shuffle(
    spark, monkeypatch, capsys, count
):
    monkeypatch.setattr(timeline, "INTERVALS_PER_TASK", 10, raising=False)
    interval_rows = [(1, minute(0), minute(2000)), (1, minute(2000), minute(2030))] * (
        count // 2
    )
    intervals_df = create_df(
        spark, "key int, opened timestamp_ntz, closed timestamp_ntz", interval_rows
    )
    peaks_df = peak_overlap(intervals_df, ["key"], "opened", "closed")

    peaks_df.explain()
    plan = capsys.readouterr().out
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)) == {
        str(count // 10)
    }
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert rows(peaks_df) == [(1, count // 2, minute(0), count // 2 * 2030 * 60)]


def test_preceding_max_covers_all_earlier_blocks(spark, random):
    readings = sorted(
        (1, minute(t), random.randrange(t + 1)) for t in random.sample(range(900), 60)
    )
    readings_df = create_df(spark, "key int, moment timestamp_ntz, value int", readings)
    assert collect_sorted_rows(
        with_preceding_max(readings_df, "key", "moment", "value")
    ) == [
        (*reading, max((value for *_, value in readings[:i]), default=None))
        for i, reading in enumerate(readings)
    ]


def test_intervals_merge_only_within_max_gap(spark):
    intervals = [(0, 200), (10, 10), (230, 230), (261, 270), (300, 300), (331, 331)]
    interval_rows = [(1, minute(start), minute(end), 1) for start, end in intervals]
    intervals_df = create_df(
        spark,
        "key int, opened timestamp_ntz, closed timestamp_ntz, size int",
        interval_rows,
    )
    assert collect_sorted_rows(
        merge_intervals(intervals_df, ["key"], "opened", "closed", 30 * 60, ["size"])
    ) == [
        (1, minute(0), minute(230), 3),
        (1, minute(261), minute(300), 2),
        (1, minute(331), minute(331), 1),
    ]


def test_stratified_samples_have_exact_sizes_and_are_deterministic_per_seed(session):
    sizes = {1: 1, 2: 50, 3: 51, 4: 2000}
    population = [
        (stratum, 10_000 * stratum + i)
        for stratum, size in sizes.items()
        for i in range(size)
    ]

    def draw_sample(values, seed):
        return collect_sorted_rows(
            sample_per_stratum(
                create_df(session, "stratum int, id int", values),
                "stratum",
                "id",
                50,
                seed,
            )
        )

    sample = draw_sample(population, seed=1)
    assert Counter((stratum, weight) for stratum, _, weight in sample) == {
        (1, 1.0): 1,
        (2, 50.0): 1,
        (3, 25.5): 2,
        (4, 50.0): 40,
    }
    assert (
        draw_sample(population[::-1], seed=1)
        == sample
        != draw_sample(population, seed=2)
    )
