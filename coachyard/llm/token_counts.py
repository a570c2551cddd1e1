"""Incremental token counting that avoids re-encoding whole documents after edits.

`count_tokens` encodes a corpus once and adds a segment tree to each document, as a regular column that can be
stored with it. `apply_edits` then edits the texts, re-encodes only the affected leaves and updates their ancestors'
sums. Its result can be edited again. Neither function shuffles. The count always matches a full re-encode.

`vocabulary` is any Spark-readable path to a byte-level BPE rank file, with one base64 token and its rank per
line. Strings that look like special tokens are encoded as ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.llm.batches import Columns, with_computed_columns
from coachyard.llm.scratch import store
from coachyard.llm.token_tree import PRE_TOKEN_PATTERN, Edit, TokenTree
from coachyard.sources.files import Location

LEAF_CHARS = 256

_TOKEN_COUNT_SCHEMA = (
    "n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"
)


def count_tokens(
    docs: DataFrame, vocabulary: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add `n_tokens` and `token_tree` columns, replacing any existing columns with those names.

    Null and empty texts have zero tokens. Duplicate rows are kept and get the same count.
    """
    return with_computed_columns(
        docs,
        partial(_build_trees, _TokenCounter(docs.sparkSession, vocabulary, leaf_chars)),
        _TOKEN_COUNT_SCHEMA,
    )


def apply_edits(
    counted_docs: DataFrame, vocabulary: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's `edits` and update `text`, `n_tokens` and `token_tree`.

    `edits` is an array of (`start`, `end`, `replacement`) structs with zero-based, end-exclusive code point offsets.
    The column is dropped, and `n_reencoded` is added with the number of characters that had to be encoded.

    Edits are applied in (start, end, replacement) order. Offsets are clamped between the end of the previous edit
    and the end of the text. Edits with a null offset are ignored, duplicates are applied once, and a null
    replacement deletes the range. A null text stays null unless something is inserted. The tree is rebuilt if it
    is null or its character count does not match the text length.
    """
    edit_batch = partial(
        _edit_trees, _TokenCounter(counted_docs.sparkSession, vocabulary, leaf_chars)
    )
    return with_computed_columns(
        counted_docs,
        edit_batch,
        f"text string, {_TOKEN_COUNT_SCHEMA}, n_reencoded long",
        drop=["edits"],
    )


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect (`start`, `end`, `replacement`) rows into an `edits` array per `doc_id` and left join it to `docs`."""
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end", "replacement")).alias("edits")
    )
    return docs.drop("edits").join(store(edits_by_doc), "doc_id", "left")


class _TokenCounter:
    """Callable that counts the tokens in a text. The tokenizer is built lazily in the task that first needs it."""

    def __init__(self, spark: SparkSession, vocabulary: str, leaf_chars: int):
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        lines = map(str.split, Location(spark, vocabulary).read_text().splitlines())
        self._ranks = spark.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
        self.leaf_chars = leaf_chars

    def __call__(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )


def _build_trees(count: _TokenCounter, batch: pa.RecordBatch) -> Columns:
    trees = [
        TokenTree.of_text(text or "", count, count.leaf_chars)
        for text in batch["text"].to_pylist()
    ]
    return [[tree.total for tree in trees], [vars(tree) for tree in trees]]


def _edit_trees(count: _TokenCounter, batch: pa.RecordBatch) -> Columns:
    rows = []
    for text, stored_tree, edits in zip(
        *(batch[name].to_pylist() for name in ("text", "token_tree", "edits"))
    ):
        old_text = text or ""
        is_current = stored_tree is not None and stored_tree["chars"][1] == len(
            old_text
        )
        tree = (
            TokenTree(**stored_tree)
            if is_current
            else TokenTree.of_text(old_text, count, count.leaf_chars)
        )
        new_text, n_reencoded = tree.apply(
            old_text,
            _normalize_edits(edits or [], len(old_text)),
            count,
            count.leaf_chars,
        )
        n_reencoded += 0 if is_current else len(old_text)
        rows.append(
            (
                None if text is None and not new_text else new_text,
                tree.total,
                vars(tree),
                n_reencoded,
            )
        )
    return [list(column) for column in zip(*rows)]


def _normalize_edits(edits: list[dict | None], text_length: int) -> Iterator[Edit]:
    valid_edits = (
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    cursor = 0
    for start, end, replacement in sorted(
        {
            (edit["start"], edit["end"], edit["replacement"] or "")
            for edit in valid_edits
        }
    ):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, start), text_length)
        yield Edit(start, cursor, replacement)
