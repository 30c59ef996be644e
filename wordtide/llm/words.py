"""Split a batch of texts into words, delimited by spaces and the control characters U+0009 to U+000D."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    get_text_buffers,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class ShingleCounts(NamedTuple):
    """Sorted distinct shingle hashes and their occurrence counts for each text."""

    keys: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and counts for one text."""
        span = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        return self.keys[span], self.counts[span]


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. A null text has no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` contains ``counts[t]`` words starting at word ``offsets[t]``,
    and spans the bytes from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = get_text_buffers(texts)
        self._in_word = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self._hashes = None

    @property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        if self._hashes is None:
            self._hashes = self._hash_by_octets()
        return self._hashes

    def _hash_by_octets(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            - lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_blocks = (
            blocks[self.starts[word_idx] + block_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(extra_blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every sliding window of ``width`` words within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], n_windows), lengths_to_row_indices(
            n_windows
        )

    def shingles(self, width: int) -> ShingleCounts:
        """Count each text's shingles of ``width`` words. A shorter text, even an empty one, is a single shingle."""
        text_starts = self.offsets[:-1] + width * np.arange(len(self.counts))
        padded = np.zeros(len(self.starts) + width * len(self.counts), np.uint64)
        padded[concat_ranges(text_starts, self.counts)] = self.hashes
        n_shingles = np.maximum(self.counts - width + 1, 1)
        keys = compute_rolling_hashes(padded, width)[
            concat_ranges(text_starts, n_shingles)
        ]
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            keys[start:end].sort()
        key_offsets = run_offsets(keys, lengths_to_row_indices(n_shingles))
        return ShingleCounts(
            keys[key_offsets[:-1]],
            np.diff(key_offsets),
            np.searchsorted(key_offsets, offsets),
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate all words, each followed by one space, and return the bytes and each word's byte offset."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        normalized_text = np.full(offsets[-1], 0x20, np.uint8)
        normalized_text[is_word_byte] = self.data[self._in_word]
        return normalized_text.tobytes(), offsets


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full window ``hashes[i:i + width]`` by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes
