"""Segment tree over a text's pre-tokens, used to update its token count incrementally after edits.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them. Each leaf is a run of
whole pre-tokens, split only where the adjacent characters guarantee a pre-token boundary. Leaf counts are therefore
additive, and an edit affects only the leaves that contain the edited range or an adjacent character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import regex

# The byte-level BPE pre-tokenizer pattern, and positions where it is guaranteed to split. Matching whitespace
# 64 characters at a time gives the same splits, but keeps very long runs from overflowing the regex engine's stack.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"""
_SAFE_SPLIT = regex.compile(r"(?<=\S)(?=[ \n])|(?<=[\p{L}\p{N}])(?=\p{P})")


class Edit(NamedTuple):
    """A replacement of the code points from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    replacement: str


class TokenTree:
    """Segment tree of `chars` and `tokens` sums in heap order: node 1 is the root and leaves fill the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_text(
        cls, text: str, count_tokens: Callable[[str], int], leaf_chars: int
    ) -> TokenTree:
        chunks = list(_split_into_leaves(text, leaf_chars))
        return cls(
            _build_sum_tree([len(chunk) for chunk in chunks]),
            _build_sum_tree([count_tokens(chunk) for chunk in chunks]),
        )

    @property
    def total(self) -> int:
        return self.tokens[1]

    def apply(
        self,
        text: str,
        edits: Iterable[Edit],
        count_tokens: Callable[[str], int],
        leaf_chars: int,
    ) -> tuple[str, int]:
        """Apply sorted, disjoint edits and update the tree. Return the new text and the re-encoded character count."""
        reversed_parts = []
        prefix_end = len(text)
        n_reencoded = 0
        for first, last, start, end, region_edits in reversed(self._regions(edits)):
            region = _apply_edits_to_range(text, start, end, region_edits)
            # If the region grew only slightly, use larger leaves to avoid rebuilding the tree.
            avg_leaf_chars = -(-len(region) // (last - first + 1))
            chunks = list(
                _split_into_leaves(
                    region,
                    (
                        max(avg_leaf_chars, leaf_chars)
                        if avg_leaf_chars <= 2 * leaf_chars
                        else leaf_chars
                    ),
                )
            )
            self._replace(
                first,
                last,
                [len(chunk) for chunk in chunks],
                [count_tokens(chunk) for chunk in chunks],
            )
            reversed_parts += [text[end:prefix_end], region]
            prefix_end = start
            n_reencoded = n_reencoded + len(region)
        return text[:prefix_end] + "".join(reversed(reversed_parts)), n_reencoded

    def _regions(
        self, edits: Iterable[Edit]
    ) -> list[tuple[int, int, int, int, list[Edit]]]:
        """Return (first leaf, last leaf, text start, text end, edits) for each run of affected leaves."""
        regions = []
        for edit in edits:
            first, start, _ = self._leaf_at(edit.start - 1)
            last, _, end = self._leaf_at(edit.end)
            region_edits = []
            if regions and first <= regions[-1][1]:
                first, _, start, _, region_edits = regions.pop()
            region_edits.append(edit)
            regions.append((first, last, start, end, region_edits))
        return regions

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index and text range of the leaf containing `position`, clamped to the text bounds."""
        n_leaves, node, start = len(self.chars) // 2, 1, 0
        position = max(min(position, self.chars[1] - 1), 0)
        while node < n_leaves:
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node - n_leaves, start, start + self.chars[node]

    def _replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            n_leaves = len(sums) // 2
            low, high = n_leaves + first, n_leaves + last
            if len(values) > last - first + 1:
                sums[:] = _build_sum_tree(
                    [
                        *sums[n_leaves:low],
                        *values,
                        *_strip_trailing_zeros(sums[high + 1 :]),
                    ]
                )
                continue
            sums[low : high + 1] = values + [0] * (last - first + 1 - len(values))
            while low > 1:
                low, high = low // 2, high // 2
                sums[low : high + 1] = [
                    sums[2 * node] + sums[2 * node + 1] for node in range(low, high + 1)
                ]


def _split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = _SAFE_SPLIT.search(text, start + leaf_chars)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _apply_edits_to_range(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join(parts) + text[start:end]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    size = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * size + leaves + [0] * (size - len(leaves))
    for node in range(size - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _strip_trailing_zeros(values: list[int]) -> list[int]:
    while values and not values[-1]:
        values.pop()
    return values
