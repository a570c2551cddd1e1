"""Suffix array over one shard of word ids, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

SENTINEL = 0
_STRIDE = np.arange(4)


class SuffixArray:
    """Suffix array of `symbols`. Symbols must be positive, and each text must be terminated by `SENTINEL`.

    Patterns are slices of a `source` array, defined by `starts` and `lengths`. They must not contain `SENTINEL`.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def longest_match(
        self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each pattern's longest prefix match, which is always adjacent to its insertion point."""
        _, left_lcp, right_lcp = self._bisect(source, starts, lengths, past_equal=False)
        return np.maximum(left_lcp, right_lcp)

    def occurrences(
        self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of `order` whose suffixes start with each pattern."""
        low, _, _ = self._bisect(source, starts, lengths, past_equal=False)
        high, _, _ = self._bisect(source, starts, lengths, past_equal=True)
        return low, high

    def _bisect(
        self,
        source: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion point and its longest common prefix (LCP) length with each adjacent suffix."""
        low, left_lcp, right_lcp = np.zeros((3, len(starts)), dtype=np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            suffix = self.order[mid]
            start = starts[active]
            length = lengths[active]
            lcp = self._shared(
                source,
                start,
                length,
                suffix,
                np.minimum(left_lcp[active], right_lcp[active]),
            )
            is_greater = (
                source.take(start + lcp, mode="clip") > self.symbols[suffix + lcp]
            )
            go_right = np.where(lcp == length, past_equal, is_greater)
            low[active[go_right]], left_lcp[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], right_lcp[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, left_lcp, right_lcp

    def _shared(
        self,
        source: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        suffixes: np.ndarray,
        lcp: np.ndarray,
    ) -> np.ndarray:
        """Extend `lcp` in place to the length of the longest common prefix of each pattern and its suffix."""
        active = np.arange(len(starts))
        while len(active):
            offsets = lcp[active, None] + _STRIDE
            pattern_symbols = source.take(starts[active, None] + offsets, mode="clip")
            suffix_symbols = self.symbols.take(
                suffixes[active, None] + offsets, mode="clip"
            )
            matches = np.logical_and.accumulate(
                (pattern_symbols == suffix_symbols) & (offsets < lengths[active, None]),
                axis=1,
            )
            lcp[active] += matches.sum(axis=1)
            active = active[matches[:, -1]]
        return lcp


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Larsson and Sadakane, 2007). Each pass sorts only the remaining ties."""
    size = len(symbols)
    bits_per_symbol = (int(symbols.max()) + 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.concatenate([symbols + 1, np.zeros(prefix_length, dtype=symbols.dtype)])
    keys = np.zeros(size, dtype=np.int64)
    for offset in range(prefix_length):
        keys = (keys << bits_per_symbol) | padded[offset : offset + size]
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, dtype=np.int64)
    while len(tied):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = order[tied][sort_indices]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = (
            np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0)) + 1
        )
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order
