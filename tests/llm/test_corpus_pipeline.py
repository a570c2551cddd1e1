from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from coachyard.llm.scratch import store
from tests.llm.support import make_corpus, make_numbered_text
from tests.support import create_df, sort_nulls_first, collect_sorted_rows

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "first shared line\nsecond shared line\nthird shared line"


def write_tables(
    spark,
    output_dir: Path,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    sources = ["a", "b", None]
    docs = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text) if text else None)
        for doc_id, text in texts
    ]
    make_corpus(spark, docs, COLUMNS).write.parquet(
        str(output_dir / "documents.parquet")
    )
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(i, make_numbered_text(f"clean{i}x", 20)) for i in range(100, 160)]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, make_numbered_text("long", 60_000)),
    ]
    # "grobble" is a made-up placeholder for a toxic term.
    toxic = [
        (i, f"{make_numbered_text(f'clean{i}x', 20)}. grobble") for i in range(300, 330)
    ]
    footer_docs = [(1, f"own one\n{FOOTER}"), (2, f"own two\n{FOOTER}"), (3, FOOTER)]
    original = (4, make_numbered_text("w", 60))
    near_duplicate = (5, make_numbered_text("w", 61))
    contaminated = (6, "As asked: " + make_numbered_text("q", 10))
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in clean + toxic]
    unchanged = [*clean, *edge_cases, original, footer_docs[0]]
    trimmed = (2, "own two")
    texts = [*unchanged, *footer_docs[1:], near_duplicate, clean[0], contaminated]
    input_dir = write_tables(
        spark, tmp_path, texts + toxic, labels, [(1, make_numbered_text("q", 30))]
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_by_stage = [
        texts,
        [*unchanged, trimmed, near_duplicate, clean[0], contaminated],
        [*unchanged, trimmed, contaminated],
        [*unchanged, trimmed],
    ]
    for (_, stage), expected_docs in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(
            docs_df, "doc_id", "text", "n_chars", "n_removed"
        ) == sort_nulls_first(
            (doc_id, text, len(text) if text else None, "n_removed")
            for doc_id, text in expected_docs
        )
    mixed_rows = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir),
        "doc_id",
        "text",
        "copy",
    )
    assert {(doc_id, text) for doc_id, text, _ in mixed_rows} <= set(
        expected_by_stage[-1]
    )
    assert {copy_number for _, _, copy_number in mixed_rows} == {1, 2, 3}


@pytest.mark.parametrize("texts", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_empty_or_null_input_writes_empty_mix(spark, tmp_path, texts):
    corpus_pipeline.main(
        [write_tables(spark, tmp_path, texts, [], []), str(tmp_path / "mix")]
    )
    assert spark.read.parquet(str(tmp_path / "mix")).isEmpty()
