from __future__ import annotations

from random import Random

import pytest

from coachyard.llm.line_dedup import remove_repeated_lines
from tests.llm.support import make_corpus, make_numbered_text, positions_to_spans
from tests.support import sort_nulls_first, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed", "removed_runs")


def dedup_lines_by_brute_force(
    docs: list[tuple[int, str]], min_lines: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in docs:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        duplicate_positions = set()
        for start in range(len(nonblank_indices) - min_lines + 1):
            window = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + min_lines]
            )
            if window in seen:
                duplicate_positions.update(range(start, start + min_lines))
            seen.add(window)
        removed_runs = [
            (nonblank_indices[start], nonblank_indices[end - 1] + 1)
            for start, end in positions_to_spans(duplicate_positions)
        ]
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if not any(start <= i < end for start, end in removed_runs)
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
                removed_runs,
            )
        )
    return result


@pytest.mark.parametrize(("min_lines", "different_lines"), [(1, 300), (3, 9), (5, 3)])
def test_removed_runs_match_brute_force(spark, min_lines, different_lines):
    rng = Random(min_lines)
    lines = [f"line {i}" for i in range(different_lines)] + ["", " line 0\r"]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(80)
    ]
    deduped_df = remove_repeated_lines(
        make_corpus(spark, docs), min_lines, keep_shorter=True
    )
    assert collect_sorted_rows(
        deduped_df, *RESULT_COLUMNS
    ) == dedup_lines_by_brute_force(docs, min_lines)


@pytest.mark.parametrize("min_lines", [2, 3])
def test_keeps_only_first_occurrence_regardless_of_window_size(spark, min_lines):
    rng = Random(min_lines)
    lines = [rng.choice([f"line {i}"] * 8 + ["", " line 1\r"]) for i in range(400)]
    starts_per_doc = (rng.choices(range(400), k=rng.randrange(6)) for _ in range(80))
    texts = (
        "\n".join(
            line
            for start in starts
            for line in lines[start : start + rng.randint(1, 6)]
        )
        for starts in starts_per_doc
    )
    docs = list(enumerate(texts))
    assert collect_sorted_rows(
        remove_repeated_lines(make_corpus(spark, docs), min_lines), *RESULT_COLUMNS
    ) == dedup_lines_by_brute_force(docs, 1)


def test_removes_one_and_two_line_duplicates(spark):
    paragraph = make_numbered_text("word", 60)
    cases = [
        (paragraph, paragraph),
        (paragraph, ""),
        (f"a\n{paragraph}\nb", "a\nb"),
        ("c\nd", "c\nd"),
        ("c\n\nd", ""),
        ("e\nc\nd\nf\ne", "e\nf"),
    ]
    deduped_df = remove_repeated_lines(
        make_corpus(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (doc_id, expected) for doc_id, (_, expected) in enumerate(cases)
    ]


@pytest.mark.parametrize("keep_shorter", [False, True])
def test_handles_edge_cases_and_long_documents(spark, keep_shorter):
    long_text = make_numbered_text("line ", 30_000, "\n")
    docs = [(None, "a\nb\nc\nd"), (1, None), (2, ""), (3, "a\nb\nc"), (3, "a\nb\nc")]
    docs += [(4, "a\nb\nx"), (5, "y\na\n\nb\nc\n")]
    docs += [
        (6, long_text),
        (7, f"first\n{long_text}\nlast"),
        (8, "same\n" * 30_000),
        (None, None),
    ]
    deduped_df = remove_repeated_lines(
        make_corpus(spark, docs), keep_shorter=keep_shorter
    )
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == sort_nulls_first(
        [
            (None, "d", 4, 3, [(0, 3)]),
            (None, None, 0, 0, []),
            (1, None, 0, 0, []),
            (2, "", 1, 0, []),
            (3, "a\nb\nc", 3, 0, []),
            (3, "a\nb\nc", 3, 0, []),
            (4, "a\nb\nx", 3, 0, []) if keep_shorter else (4, "x", 3, 2, [(0, 2)]),
            (5, "y\n", 6, 4, [(1, 5)]),
            (6, long_text, 30_000, 0, []),
            (7, "first\nlast", 30_002, 30_000, [(1, 30_001)]),
            (8, "same\n", 30_001, 29_999, [(1, 30_000)]),
        ]
    )
    assert set(
        collect_sorted_rows(deduped_df, "doc", "row", "lines", "`odd.name`")
    ) == {("doc", "row", "lines", "odd.name")}


def test_empty_input(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).isEmpty()
