"""Remove duplicate passages from a corpus using seed-and-extend matching.

1. Winnowing selects an anchor in every window of `min_words` words: the word n-gram with the smallest hash.
   Two copies of a window therefore share an anchor at the same offset.
2. Anchors that occur more than once are seeds. Flanks, the words on either side, are fetched only for seeds.
3. Each seed is joined to a single occurrence of its anchor (the leader) rather than to all of them, and the match
   is extended in both directions. Flanks span every window that selected the anchor, so the matches within a
   longer repeat overlap.
4. Two seeds can match each other past the point where they diverge from the leader. Windows not covered by a
   match (open windows) are therefore compared with each other, so no repeat is missed.

Words are split on ASCII whitespace, are case-sensitive and are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.llm.batches import (
    Columns,
    build_schema,
    build_list_array,
    map_batches,
    concat_ranges,
    select_doc_texts,
    with_computed_columns,
)
from coachyard.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    document_key,
    merge_spans,
    pack_passthrough_columns,
    span,
)
from coachyard.llm.key_filter import sparse_left_join, split_by_keys
from coachyard.llm.scratch import store, materialize_result
from coachyard.llm.words import Words, combine_hashes, hash_ngrams

MIN_WORDS = 35

_SEED_BATCH_SIZE = 20_000


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from `text` every passage of at least `min_words` words that also occurs elsewhere in the corpus.

    All occurrences are removed along with their trailing whitespace, including repeats within one document. Every
    row is retained and gains `n_words`, `n_removed` and the maximal `removed_spans`, as 0-based word positions in
    the input. Existing columns with those names are replaced. Null texts stay null. Duplicate rows count as repeats.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    texts = select_doc_texts(docs).select(document_key().alias("doc"), "text")
    repeats = materialize_result(
        docs.sparkSession, lambda: _find_maximal_repeats(texts, _Winnowing(min_words))
    )
    output_cols = ("text", "n_words", "n_removed", "removed_spans")
    df = docs.select(
        pack_passthrough_columns(docs, output_cols), document_key().alias("doc"), "text"
    )
    df = sparse_left_join(df, repeats, "doc")
    df = df.select("row", "text", F.coalesce("spans", F.array()).alias("removed_spans"))
    return with_computed_columns(
        df, _remove_spans, "text string, n_words long, n_removed long"
    ).select("row.*", *output_cols)


def _find_maximal_repeats(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return each `doc` that contains repeated passages, with their merged `spans`."""
    spark = texts.sparkSession
    seeds = materialize_result(spark, lambda: _find_seeds(texts, winnowing))
    seeded_texts, _ = split_by_keys(texts, seeds, "doc")
    matches = materialize_result(
        spark, lambda: _extend_seed_matches(seeded_texts.join(seeds, "doc"), winnowing)
    )

    occurrences = F.expr(
        "stack(2, doc, position, leader.doc, leader.position) AS (doc, position)"
    )
    long_matches = matches.filter(
        F.col("left") + winnowing.gram + F.col("right") >= winnowing.min_words
    )
    match_span = span(
        F.col("position") - F.col("left"),
        F.col("position") + winnowing.gram + F.col("right"),
    )
    extended_spans = long_matches.select(occurrences, "left", "right").select(
        "doc", match_span.alias("span")
    )

    windows = matches.select("doc", F.inline("open_windows"))
    duplicate_windows = windows.join(
        _find_duplicate_keys(windows, "window"), "window", "left_semi"
    )
    duplicate_windows = duplicate_windows.select(
        "doc", span(F.col("start"), F.col("start") + winnowing.min_words)
    )
    return (
        extended_spans.union(duplicate_windows)
        .distinct()
        .groupBy("doc")
        .agg(merge_spans(F.collect_list("span")).alias("spans"))
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return store(df.groupBy(key).count().filter("count > 1").select(key))


def _find_seeds(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return the `positions` of repeated anchors per `doc`, with `has_twin` flagging duplicate rows."""
    added_schema = "anchors array<struct<position: int, anchor: long>>"
    anchors = store(
        with_computed_columns(texts, winnowing.anchors, added_schema, drop=["text"])
    ).select("doc", F.inline("anchors"))
    seeds = (
        anchors.join(_find_duplicate_keys(anchors, "anchor"), "anchor", "left_semi")
        .groupBy("doc", "position")
        .count()
    )
    return seeds.groupBy("doc").agg(
        F.sort_array(F.collect_list("position")).alias("positions"),
        (F.max("count") > 1).alias("has_twin"),
    )


def _extend_seed_matches(seeded_texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return each seed's `leader`, matching word counts to the `left` and `right`, and `open_windows`."""
    schema = build_schema(
        seeded_texts, ["doc", "has_twin"], "position int, anchor long, flanks binary"
    )
    seeds = store(map_batches(seeded_texts, winnowing.flanks, schema))
    leaders = seeds.groupBy("anchor").agg(
        F.min(F.struct("doc", "position", "flanks")).alias("leader"),
        (F.count("*") > 2).alias("has_others"),
    )
    leader = F.col("leader")
    leaders = leaders.withColumns(
        {"leader_flanks": leader["flanks"], "leader": leader.dropFields("flanks")}
    )
    pairs = seeds.join(store(leaders), "anchor")
    pairs = pairs.filter(
        F.col("has_twin") | (F.struct("doc", "position") != F.col("leader"))
    )
    added_schema = (
        "left int, right int, open_windows array<struct<start: int, window: long>>"
    )
    drop_cols = ["anchor", "flanks", "leader_flanks", "has_twin", "has_others"]
    return with_computed_columns(
        pairs, winnowing.extend, added_schema, drop=drop_cols, sized_by="flanks"
    )


@dataclass(frozen=True)
class _Winnowing:
    """Per-batch winnowing and match extension. A window is an anchor of `gram` words plus `flank` more words."""

    min_words: int

    @property
    def gram(self) -> int:
        return self.min_words // 2

    @property
    def flank(self) -> int:
        return self.min_words - self.gram

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], WHITESPACE_WORD_PATTERN)
        ngrams = hash_ngrams(words.hashes(), self.gram)
        anchor_indices = _window_minima(ngrams, self.flank + 1)[
            np.flatnonzero(words.remaining() >= self.min_words)
        ]
        anchor_indices = anchor_indices[np.diff(anchor_indices, prepend=-1) > 0]
        rows = np.searchsorted(words.first, anchor_indices, side="right") - 1
        values = [
            (anchor_indices - words.first[rows]).astype(np.int32),
            ngrams[anchor_indices].view(np.int64),
        ]
        return [
            build_list_array(
                rows,
                pa.StructArray.from_arrays(values, ["position", "anchor"]),
                len(batch),
            )
        ]

    def flanks(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Emit one row per seed with its flanks: the word hashes of the windows that selected it, zero-padded."""
        words = Words(batch["text"], WHITESPACE_WORD_PATTERN)
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, self.gram)
        offsets = np.arange(1, self.flank + 1)
        seed_rows = np.repeat(np.arange(len(batch)), batch["positions"].value_lengths())
        for chunk_start in range(0, len(seed_rows), _SEED_BATCH_SIZE):
            rows = seed_rows[chunk_start : chunk_start + _SEED_BATCH_SIZE]
            positions = (
                batch["positions"].flatten().slice(chunk_start, _SEED_BATCH_SIZE)
            )
            starts = (words.first[rows] + positions.to_numpy())[:, None]
            before, after, anchors = (
                starts - offsets,
                starts + offsets + self.gram - 1,
                ngrams[starts],
            )
            left_mask = (before >= words.first[rows, None]) & (
                ngrams.take(before, mode="clip") >= anchors
            )
            right_mask = (after < words.first[rows + 1, None]) & (
                ngrams.take(starts + offsets, mode="clip") > anchors
            )
            before, after = (
                hashes.take(indices, mode="clip")
                * np.logical_and.accumulate(mask, axis=1)
                for indices, mask in ((before, left_mask), (after, right_mask))
            )
            flanks = pa.py_buffer(np.hstack([before[:, ::-1], after]).tobytes())
            packed = pa.Array.from_buffers(
                pa.binary(16 * self.flank), len(rows), [None, flanks]
            )
            yield [
                batch["doc"].take(rows),
                batch["has_twin"].take(rows),
                positions,
                anchors[:, 0].view("i8"),
                packed,
            ]

    def extend(self, batch: pa.RecordBatch) -> Columns:
        seed_flanks, leader_flanks = (
            np.frombuffer(b"".join(batch[name].to_pylist()), dtype=np.uint64).reshape(
                len(batch), -1
            )
            for name in ("flanks", "leader_flanks")
        )
        is_match = (seed_flanks == leader_flanks) & (seed_flanks != 0)
        left = np.logical_and.accumulate(is_match[:, self.flank - 1 :: -1], axis=1).sum(
            axis=1, dtype=np.int32
        )
        right = np.logical_and.accumulate(is_match[:, self.flank :], axis=1).sum(
            axis=1, dtype=np.int32
        )

        anchor_offsets = np.arange(self.flank, -1, -1)
        is_unmatched = (anchor_offsets > left[:, None]) | (
            self.flank - anchor_offsets > right[:, None]
        )
        candidates = np.flatnonzero(
            batch["has_others"].to_numpy(zero_copy_only=False)
            & is_unmatched.any(axis=1)
        )
        context = np.insert(
            seed_flanks[candidates],
            self.flank,
            batch["anchor"].to_numpy().view(np.uint64)[candidates],
            axis=1,
        )
        is_complete = sliding_window_view(context != 0, self.flank + 1, axis=1).all(
            axis=2
        )
        rows, columns = np.nonzero(is_unmatched[candidates] & is_complete)
        starts = (
            batch["position"].to_numpy()[candidates[rows]] - anchor_offsets[columns]
        ).astype(np.int32)
        window_hashes = combine_hashes(
            hash_ngrams(context, self.flank + 1)[rows, columns],
            columns.astype(np.uint64),
        ).view(np.int64)
        values = pa.StructArray.from_arrays(
            [starts, window_hashes], ["start", "window"]
        )
        return [left, right, build_list_array(candidates[rows], values, len(batch))]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the rightmost minimum in each sliding window of `width` values."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = indices[:-step] + (indices[step:] - indices[:-step]) * (
            values[step:] <= values[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return indices


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], WHITESPACE_WORD_PATTERN)
    rows = np.repeat(np.arange(len(batch)), batch["removed_spans"].value_lengths())
    starts, ends = (
        words.first[rows] + bound.to_numpy()
        for bound in batch["removed_spans"].flatten().flatten()
    )
    text_ends = words.text_starts[1:] - 1
    byte_lengths = (
        np.minimum(np.append(words.starts, len(words.data))[ends], text_ends[rows])
        - words.starts[starts]
    )
    keep_mask = np.ones(len(words.data), dtype=bool)
    keep_mask[words.text_starts - 1] = False
    keep_mask[concat_ranges(words.starts[starts], byte_lengths)] = False
    output_sizes = (
        text_ends
        - words.text_starts[:-1]
        - np.bincount(rows, byte_lengths, len(batch)).astype(np.int64)
    )
    offsets = np.concatenate([[0], np.cumsum(output_sizes)]).astype(np.int32)
    cleaned_texts = pa.StringArray.from_buffers(
        len(batch), pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])
    )
    cleaned_texts = pc.if_else(batch["text"].is_valid(), cleaned_texts, None)
    return [
        cleaned_texts,
        words.counts,
        np.bincount(rows, ends - starts, len(batch)).astype(np.int64),
    ]
