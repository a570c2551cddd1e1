from __future__ import annotations

import base64
import os
from functools import cache
from pathlib import Path

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coachyard.llm.token_counts import apply_edits, attach_edits, count_tokens
from coachyard.llm.token_tree import Edit, TokenTree
from tests.llm.support import EDGE_CASE_DOCS, make_corpus, make_numbered_text
from tests.support import sort_nulls_first, collect_sorted_rows

PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDIT_SCHEMA = "doc_id bigint, start int, end int, replacement string"
TEXT_FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "ing",
    "12",
    ".",
    "é",
    "。",
    "語",
    "😀",
    "\x1c",
    "\xa0",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoding() -> tiktoken.Encoding:
    lines = map(str.split, Path(vocabulary()).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count(text: str | None) -> int:
    return len(encoding().encode_ordinary(text or ""))


@given(TEXT_STRATEGY, st.integers(1, 9), st.data())
@settings(deadline=None, database=None, max_examples=300)
def test_token_tree_matches_full_recount_after_edits(text, leaf_chars, data):
    tree = TokenTree.of_text(text, count, leaf_chars)
    for _ in range(3):
        bounds = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            Edit(start, end, data.draw(TEXT_STRATEGY))
            for start, end in zip(bounds[0::2], bounds[1::2])
        ]
        edited_text, _ = tree.apply(text, edits, count, leaf_chars)
        for start, end, replacement in reversed(edits):
            text = text[:start] + replacement + text[end:]
        assert (edited_text, tree.chars[1], tree.total) == (
            text,
            len(text),
            count(text),
        )


def test_token_counts_match_reference_tokenizer(spark):
    docs = [
        (1, "It's  a\n\ntest, 語 <|endoftext|>"),
        (1, "x" * 30_000),
        *[(2, make_numbered_text("w", 500))] * 2,
        *EDGE_CASE_DOCS,
    ]
    docs += [
        (3, "".join("\n" * length + "a" + " " * length + "b" for length in range(200)))
    ]
    counts_df = count_tokens(make_corpus(spark, docs), vocabulary())
    expected = [(doc_id, count(text), "token") for doc_id, text in docs]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", "token"
    ) == sort_nulls_first(expected)


def test_counts_over_a_million_consecutive_spaces(spark):
    counts_df = count_tokens(
        make_corpus(spark, [(1, " " * 1_200_000 + "x")]), vocabulary()
    )
    assert collect_sorted_rows(counts_df, "n_tokens") == [(1_200_000,)]


def test_edits_update_persisted_token_trees_incrementally(spark, tmp_path):
    long_text = make_numbered_text("word", 100_000)
    docs = [
        (1, long_text),
        (2, "abc def"),
        (2, "abc def"),
        (3, None),
        (4, None),
        (None, "untouched"),
        (5, "uncounted"),
    ]
    count_tokens(make_corpus(spark, docs), vocabulary()).write.parquet(
        str(tmp_path / "counted")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counted"))
    stored_df = stored_df.withColumn(
        "token_tree", F.when(~F.col("doc_id").eqNullSafe(5), F.col("token_tree"))
    )
    edits = [
        (1, 5, 6, None),
        (1, 500_000, 500_003, " é "),
        (3, 0, 9, "new"),
        (None, 0, 1, "x"),
        (77, 0, 1, "x"),
    ]
    edits += [
        (2, -3, 2, "X"),
        (2, 1, 4, "Y"),
        (2, 99, 99, "!"),
        (2, 99, 99, "!"),
        (2, None, 3, "lost"),
    ]
    edited_df = apply_edits(
        attach_edits(stored_df, make_corpus(spark, edits, EDIT_SCHEMA)), vocabulary()
    )
    long_text = long_text[:5] + long_text[6:500_000] + " é " + long_text[500_003:]
    expected_texts = [
        "untouched",
        long_text,
        "XYdef!",
        "XYdef!",
        "new",
        None,
        "uncounted",
    ]
    actual = collect_sorted_rows(edited_df, "doc_id", "text", "n_tokens", "n_reencoded")
    assert [row[1:3] for row in actual] == [
        (text, count(text)) for text in expected_texts
    ]
    assert actual[0][3] == 0 and actual[1][3] < 1000


def test_empty_corpus(spark):
    counts_df = count_tokens(make_corpus(spark, []), vocabulary())
    assert apply_edits(
        attach_edits(counts_df, make_corpus(spark, [], EDIT_SCHEMA)), vocabulary()
    ).isEmpty()
