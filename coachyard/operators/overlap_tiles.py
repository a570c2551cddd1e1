"""Jaccard similarity between two tiles of sets, computed in one task by multiplying their membership matrices."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEEKERS_AT_ONCE, _ITEMS_AT_ONCE = 1024, 1024


def top_overlaps_in_tiles(postings: pa.Table, top_k: int) -> pa.Table:
    """Return the `top_k` most similar candidates (`others`) per query set (`seekers`), breaking ties by smaller id.

    Each row has an `item` and the sets on both sides containing it, with their `id`, `size` and extra items (`head`).
    """
    queries, candidates = (
        _Tile(postings["item"].to_numpy(), postings[side])
        for side in ("seekers", "others")
    )
    common_items = np.intersect1d(queries.items, candidates.items)
    results = []
    for start in range(0, len(queries.ids), _SEEKERS_AT_ONCE):
        batch = np.arange(start, min(start + _SEEKERS_AT_ONCE, len(queries.ids)))
        item_chunks = np.split(
            common_items, range(_ITEMS_AT_ONCE, len(common_items), _ITEMS_AT_ONCE)
        )
        intersection_sizes = sum(
            queries.holding(items)[batch] @ candidates.holding(items).T
            for items in item_chunks
        )
        jaccard = intersection_sizes / (
            queries.sizes[batch, None] + candidates.sizes - intersection_sizes
        )
        for _ in range(top_k):
            best = batch - start, jaccard.argmax(axis=1)
            matches = pa.table(
                {
                    "id": queries.ids[batch],
                    "other": candidates.ids[best[1]],
                    "overlap": jaccard[best],
                }
            )
            results.append(matches.filter(jaccard[best] > 0))
            jaccard[best] = 0
    return pa.concat_tables(results)


class _Tile:
    """One side's distinct sets, sorted by id. Parallel arrays `members` (set indices) and `items` store membership."""

    def __init__(self, items: np.ndarray, posting_lists: pa.ChunkedArray):
        posting_lists = posting_lists.combine_chunks()
        ids, sizes, heads = posting_lists.flatten().flatten()
        self.ids, first_indices, set_indices = np.unique(
            ids.to_numpy(), return_index=True, return_inverse=True
        )
        self.sizes = sizes.to_numpy()[first_indices]
        heads = heads.take(first_indices)
        self.members = np.concatenate([set_indices, heads.value_parent_indices()])
        self.items = np.concatenate(
            [np.repeat(items, posting_lists.value_lengths()), heads.flatten()]
        )

    def holding(self, items: np.ndarray) -> np.ndarray:
        """Return the binary set-by-item membership matrix for `items`, which must be sorted in ascending order."""
        matrix = np.zeros((len(self.ids), len(items)))
        mask = np.isin(self.items, items)
        matrix[self.members[mask], np.searchsorted(items, self.items[mask])] = 1
        return matrix
