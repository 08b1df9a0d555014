"""Tokenize a batch of texts into flat arrays, without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Lookup table of word bytes, consistent with ``expressions.split_words``.
_IS_WORD_BYTE = bytes(code >= 0x80 or chr(code).isalnum() for code in range(256))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to distribute unsigned 64-bit values uniformly."""
    mixed = values * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(32))


class Words:
    """Word offsets into ``data``, a buffer of concatenated texts with ASCII lowercased and nulls treated as empty.

    Word ``w`` is ``data[starts[w]:ends[w]]`` and belongs to text ``owners[w]``. Text ``t`` starts at byte offset
    ``text_starts[t]`` and contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array) -> None:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8]).lower()
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        word_mask = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        word_boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(encoded)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def firsts(self) -> np.ndarray:
        """Return a boolean mask marking the first word of each text."""
        return np.diff(self.owners, prepend=-1) != 0

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range using its length and its first and last eight bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = ends - starts
        masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = uint64_view[starts] & masks
        tail = uint64_view[np.maximum(ends - 8, starts)] & masks
        return mix64(mix64(head + lengths.astype(np.uint64)) + tail)

    def character_offsets(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets relative to the start of each text."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        base_offsets = self.text_starts[text_indices]
        num_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, base_offsets)
        return byte_offsets - base_offsets - num_continuations
