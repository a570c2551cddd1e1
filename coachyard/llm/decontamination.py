"""Detect and remove benchmark-contaminated training documents using suffix arrays.

The corpus is never shuffled. Each task splits its documents into shards, builds a word-level suffix array per
shard and binary-searches it for every suffix of every benchmark item. Items are searched in blocks of bounded size,
and each pass over the corpus handles `BLOCKS_PER_PASS` blocks, which limits the broadcast size.

Words are alphanumeric, with A-Z lowercased, and are compared exactly. Word positions are zero-based. The
benchmark has `item_id` and `text`. An item without words matches nothing. Items that share an id are treated as one
item with several texts, and an item with a null id contaminates documents but is omitted from `item_ids`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.llm.batches import (
    Columns,
    distinct_pairs,
    build_list_array,
    map_batches,
    concat_ranges,
    select_doc_texts,
    with_computed_columns,
)
from coachyard.llm.columns import (
    ALPHANUMERIC_WORD_PATTERN,
    SPANS_TYPE,
    document_key,
    merge_spans,
)
from coachyard.llm.scratch import store
from coachyard.llm.suffix_array import SENTINEL, SuffixArray
from coachyard.llm.words import Words
from coachyard.operators.frames import union_all

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_PASS = 32

# The ids and texts of a block of benchmark items.
_Block = tuple[list, list[str]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, the contaminated word `spans` and the matched `item_ids` for each input row.

    A match is `window` consecutive words of an item, or the entire item if it is shorter. Null and empty texts
    have no words, duplicate rows each get the same result, and other columns are ignored.
    """
    keyed_df = select_doc_texts(docs).select(document_key().alias("doc"), "text")
    added_ddl = f"n_words long, spans {SPANS_TYPE}, item_ids array<{_column_type(benchmark, 'item_id')}>"
    pass_dfs = [
        with_computed_columns(
            keyed_df,
            partial(_compute_contamination, blocks, window),
            added_ddl,
            drop=["text"],
            batch_bytes=SHARD_BYTES,
        )
        for blocks in _broadcast_passes(benchmark, block_bytes)
    ]
    pass_dfs = [store(pass_df) for pass_df in pass_dfs]
    contaminated_df = union_all(pass_dfs).filter(F.size("spans") > 0)
    matches_df = contaminated_df.groupBy("doc").agg(
        merge_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(F.collect_set("item_ids"))))
        ).alias("item_ids"),
    )
    joined_df = (
        pass_dfs[0].select("doc", "n_words").join(store(matches_df), "doc", "left")
    )
    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return joined_df.select("doc.doc_id", "n_words", *array_columns)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the uncontaminated rows of `docs` unchanged, including null or empty texts and duplicate clean rows."""
    for pass_index, blocks in enumerate(_broadcast_passes(benchmark, block_bytes)):
        docs = store(docs) if pass_index else docs
        docs = map_batches(
            docs,
            partial(_filter_clean_rows, blocks, window),
            docs.schema,
            batch_bytes=SHARD_BYTES,
        )
    return docs


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each item suffix's longest exact match in the corpus, keeping matches of at least `min_words` words.

    Returns `item_id`, `item_start`, `length`, `doc_id` and `doc_start`. Ties are broken by the smallest `doc_id`
    (nulls last), then the smallest `doc_start`.
    """
    schema = (
        f"item_id {_column_type(benchmark, 'item_id')}, item_start long, length long, "
        f"doc_id {_column_type(docs, 'doc_id')}, doc_start long"
    )
    per_shard_df = union_all(
        map_batches(
            select_doc_texts(docs),
            partial(_find_longest_in_shard, blocks, min_words),
            schema,
            batch_bytes=SHARD_BYTES,
        )
        for blocks in _broadcast_passes(benchmark, block_bytes)
    )
    sort_key = F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "doc_start")
    best_match = F.min_by(F.struct("length", "doc_id", "doc_start"), sort_key).alias(
        "best"
    )
    return (
        per_shard_df.groupBy("item_id", "item_start")
        .agg(best_match)
        .select("item_id", "item_start", "best.*")
    )


def _column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _broadcast_passes(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the blocks for each pass over the corpus. There is always at least one pass."""
    return map(
        benchmark.sparkSession.sparkContext.broadcast,
        batched(_iter_blocks(benchmark, block_bytes), BLOCKS_PER_PASS),
    )


def _iter_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_Block]:
    """Yield the benchmark items in one or more blocks. Only a single-item block can exceed `block_bytes`."""
    ids, texts, size = [], [], 0
    for item_id, text in (
        benchmark.select("item_id", "text").filter("text != ''").toLocalIterator()
    ):
        if texts and size + len(text.encode()) > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text.encode())
    yield ids, texts


class _Shard:
    """The words of a batch of training texts, dictionary-encoded with a local `vocabulary`, and their suffix array."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, ALPHANUMERIC_WORD_PATTERN, fold=True)
        encoded = self.words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.text_starts = self.words.first + np.arange(len(texts) + 1)
        self.index = SuffixArray(
            np.insert(encoded.indices.to_numpy() + 1, self.words.first[1:], SENTINEL)
        )

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard offsets to row indices and word positions within those rows."""
        rows = np.searchsorted(self.text_starts, offsets, side="right") - 1
        return rows, offsets - self.text_starts[rows]


class _BlockSearch:
    """The `longest` match length in a shard for each item suffix in a block."""

    def __init__(self, shard: _Shard, block: _Block):
        self.item_ids = np.array(block[0], dtype=object)
        self.items = Words(
            pa.array(block[1], pa.string()), ALPHANUMERIC_WORD_PATTERN, fold=True
        )
        # All out-of-vocabulary words share one token id, which matches nothing in the shard.
        vocab_indices = pc.index_in(self.items.strings(), shard.vocabulary)
        self.source = vocab_indices.fill_null(len(shard.vocabulary)).to_numpy() + 1
        self.longest = shard.index.longest_match(
            self.source, np.arange(len(self.items)), self.items.remaining()
        )


class _WindowMatches:
    """The shard offsets (`places`) and `lengths` of all matches for the word windows of a block's items.

    Windows are deduplicated across items before their occurrences are expanded. An instruction that prefixes
    thousands of items and is also common in the corpus therefore costs the sum of both counts, not their product.
    """

    def __init__(self, shard: _Shard, block: _Block, window: int):
        search = _BlockSearch(shard, block)
        item_indices = search.items.owners()
        sizes = np.minimum(search.items.counts, window)[item_indices]
        starts = np.flatnonzero(search.longest >= sizes)
        low, high = shard.index.occurrences(search.source, starts, sizes[starts])
        (low, high, lengths), window_ids = np.unique(
            np.stack([low, high, sizes[starts]]), axis=1, return_inverse=True
        )
        self._windows = np.repeat(np.arange(len(low)), high - low)
        self.places, self.lengths = (
            shard.index.order[concat_ranges(low, high - low)],
            lengths[self._windows],
        )
        self.rows, _ = shard.locate(self.places)
        sorted_window_ids, self._holders = distinct_pairs(
            window_ids.ravel(), item_indices[starts]
        )
        self._first_holder = np.searchsorted(sorted_window_ids, np.arange(len(low) + 1))
        self._item_ids = search.item_ids

    def items_by_row(self) -> Iterator[tuple[int, list]]:
        """Yield the index of each contaminated row with the ids of the items it matches."""
        rows, window_ids = distinct_pairs(self.rows, self._windows)
        matched_rows, row_starts = np.unique(rows, return_index=True)
        for row, row_window_ids in zip(
            matched_rows, np.split(window_ids, row_starts[1:])
        ):
            starts = self._first_holder[row_window_ids]
            ends = self._first_holder[row_window_ids + 1]
            yield row, self._item_ids[
                np.unique(self._holders[concat_ranges(starts, ends - starts)])
            ].tolist()


def _compute_contamination(
    blocks: Broadcast, window: int, batch: pa.RecordBatch
) -> Columns:
    shard = _Shard(batch["text"])
    item_ids = [[] for _ in range(len(batch))]
    match_ends = np.zeros(shard.text_starts[-1], dtype=np.int64)
    for block in blocks.value:
        matches = _WindowMatches(shard, block, window)
        np.maximum.at(match_ends, matches.places, matches.places + matches.lengths)
        for row, matched_ids in matches.items_by_row():
            item_ids[row] += matched_ids
    is_contaminated = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    rows, bounds = shard.locate(np.flatnonzero(np.diff(is_contaminated, prepend=False)))
    spans = pa.StructArray.from_arrays(
        [bounds[0::2].astype(np.int32), bounds[1::2].astype(np.int32)], ["start", "end"]
    )
    return [
        shard.words.counts,
        build_list_array(rows[0::2], spans, len(batch)),
        item_ids,
    ]


def _filter_clean_rows(
    blocks: Broadcast, window: int, batch: pa.RecordBatch
) -> Columns:
    shard = _Shard(batch["text"])
    is_clean = np.ones(len(batch), dtype=bool)
    for block in blocks.value:
        is_clean[_WindowMatches(shard, block, window).rows] = False
    return batch.filter(is_clean).columns


def _find_longest_in_shard(
    blocks: Broadcast, min_words: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    batch = batch.take(pc.sort_indices(batch["doc_id"]))
    shard = _Shard(batch["text"])
    rows, positions = shard.locate(shard.index.order)
    first_row_of_id = (
        pc.rank(batch["doc_id"], tiebreaker="min").to_numpy().astype(np.int64) - 1
    )
    sort_keys = first_row_of_id[rows] * len(rows) + positions
    for block in blocks.value:
        search = _BlockSearch(shard, block)
        starts = np.flatnonzero(search.longest >= max(min_words, 1))
        match_ranges = np.stack(
            shard.index.occurrences(search.source, starts, search.longest[starts])
        )
        unique_ranges, inverse = np.unique(match_ranges, axis=1, return_inverse=True)
        min_keys = np.array(
            [sort_keys[low:high].min() for low, high in unique_ranges.T], dtype=np.int64
        )[inverse.ravel()]
        item_indices = search.items.owners()[starts]
        yield [
            search.item_ids[item_indices].tolist(),
            starts - search.items.first[item_indices],
            search.longest[starts],
            batch["doc_id"].take(min_keys // len(rows)),
            min_keys % len(rows),
        ]
