"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from coachyard.llm.batches import concat_ranges

# Multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `pattern` must be a single repeated character class that treats all non-ASCII characters the same. With `fold`,
    A-Z are lowercased first. Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans words `first[t]` to `first[t + 1]`
    (exclusive), and the bytes from `text_starts[t]` up to the newline before the next text.
    """

    def __init__(self, texts: pa.Array, pattern: str, fold: bool = False):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # The padding terminates the last word and keeps an 8-byte read from any offset within a word in bounds.
        joined = b"\n".join([b"", *encoded, b" " * 7])
        joined = joined.lower() if fold else joined
        word_byte_table = bytes(
            bool(re.fullmatch(pattern, chr(byte))) for byte in range(256)
        )
        is_word_byte = np.frombuffer(joined.translate(word_byte_table), dtype=bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.data = np.frombuffer(joined, dtype=np.uint8)
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self._inside = is_word_byte

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, including the word itself."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self._inside])]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.ends - self.starts)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range of `data`, read in 8-byte chunks."""
        hashes = (
            mix64(self._read(starts, np.minimum(lengths, 8)))
            + lengths.astype(np.uint64) * _GOLDEN
        )
        long_ranges = np.flatnonzero(lengths > 8)
        if len(long_ranges):
            n_extra_chunks = (lengths[long_ranges] - 1) // 8
            range_ids = np.repeat(long_ranges, n_extra_chunks)
            offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
            chunks = self._read(
                starts[range_ids] + offsets, np.minimum(lengths[range_ids] - offsets, 8)
            )
            hashes[long_ranges] += np.add.reduceat(
                mix64(mix64(chunks) + offsets.astype(np.uint64)),
                np.cumsum(n_extra_chunks) - n_extra_chunks,
            )
        return mix64(hashes)

    def _read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,)
        )
        return uint64_view[offsets] & _LOW_BYTE_MASKS[lengths]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIX
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN + right)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` values along the last axis, using recursive doubling."""
    if size == 1:
        return hashes
    if size % 2:
        return combine_hashes(
            hash_ngrams(hashes, size - 1)[..., :-1], hashes[..., size - 1 :]
        )
    half_hashes = hash_ngrams(hashes, size // 2)
    return combine_hashes(half_hashes[..., : -size // 2], half_hashes[..., size // 2 :])
