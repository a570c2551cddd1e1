"""A prefix tree of ordered sets for batched similarity search with a Jaccard threshold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np

# Probes traverse the trie in batches, sized so the token-by-probe membership matrix has at most this many cells.
_TABLE_CELLS = 2**25


class SetTrie:
    """A trie that stores each set as a path of ascending token ids below `vocab_size`.

    `sizes` holds the full set sizes, which may include tokens omitted from the paths because they are unique to
    one set. Paths are kept sorted, so a node is represented by a range of paths and a depth, and a segment without
    branches is traversed in one step.
    """

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray, vocab_size: int):
        self._order = np.array(
            sorted(
                range(len(paths)),
                key=lambda index: paths[index].astype(">u4").tobytes(),
            )
        )
        self._paths = [paths[index] for index in self._order]
        self._sizes = sizes[self._order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._tokens = vocab_size

    def similar(
        self, probes: Sequence[np.ndarray], probe_sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlap sizes) for each set that meets `threshold` with any probes."""
        batch_size = max(_TABLE_CELLS // self._tokens, 1)
        for start in range(0, len(probes), batch_size):
            batch = probes[start : start + batch_size]
            membership = np.zeros((self._tokens, len(batch)), dtype=bool)
            membership[
                np.concatenate(batch),
                np.repeat(np.arange(len(batch)), [len(probe) for probe in batch]),
            ] = True
            for set_index, probe_indices, overlaps in self._walk(
                membership, probe_sizes[start : start + batch_size], threshold
            ):
                yield set_index, probe_indices + start, overlaps

    def _walk(
        self, membership: np.ndarray, probe_sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        # overlap / (a + b - overlap) >= n / d is equivalent to overlap * (n + d) >= n * (a + b).
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator
        stack = [
            (
                0,
                len(self._paths),
                0,
                np.arange(len(probe_sizes)),
                np.zeros(len(probe_sizes), dtype=np.int64),
            )
        ]
        while stack:
            low, high, start, active, overlaps = stack.pop()
            depth = _common_prefix_length(
                self._paths[low], self._paths[high - 1], start
            )
            # Count the overlap with this segment once for all sets in the subtree.
            overlaps = (
                overlaps
                + membership[self._paths[low][start:depth]].sum(axis=0, dtype=np.int32)[
                    active
                ]
            )
            max_overlaps = np.minimum(
                overlaps + self._lengths[low:high].max() - depth, probe_sizes[active]
            )
            can_match = max_overlaps * overlap_factor >= size_factor * (
                probe_sizes[active] + self._sizes[low:high].min()
            )
            active = active[can_match]
            overlaps = overlaps[can_match]
            if not len(active):
                continue
            while low < high and self._lengths[low] == depth:
                is_match = overlaps * overlap_factor >= size_factor * (
                    probe_sizes[active] + self._sizes[low]
                )
                if is_match.any():
                    yield self._order[low], active[is_match], overlaps[is_match]
                low += 1
            for _, branch in groupby(
                range(low, high), key=lambda index: self._paths[index][depth]
            ):
                path_indices = list(branch)
                stack.append(
                    (path_indices[0], path_indices[-1] + 1, depth, active, overlaps)
                )


def _common_prefix_length(
    first: np.ndarray, last: np.ndarray, known_length: int
) -> int:
    length = min(len(first), len(last))
    if first is last:
        return length
    mismatches = np.flatnonzero(first[known_length:length] != last[known_length:length])
    return known_length + int(mismatches[0]) if len(mismatches) else length
