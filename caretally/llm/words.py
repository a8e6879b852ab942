"""Vectorized tokenization and 64-bit hashing of words and word shingles.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretally.llm.arrays import (
    GOLDEN_GAMMA,
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SHINGLE_WORDS = 5

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins with word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def blocks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Hash every word, eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.blocks(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_word_idx] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, n_blocks)
        word_idx = np.repeat(long_word_idx, n_blocks)
        tail_blocks = self.blocks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        tail_blocks = mix64(
            mix64(tail_blocks) + byte_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(n_blocks)[:-1]
        )
        return mix64(hashes)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the word boundaries in a flat byte buffer of texts delimited by ``offsets``."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words, optionally lowercasing ASCII letters. A null text has no words."""
    return find_words(*from_strings(pc.ascii_lower(texts) if lower else texts))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram of ``width`` words. Shorter texts yield one n-gram, and empty texts none."""
    if width < 1:
        raise ValueError("An n-gram needs at least one word.")
    n_words = np.diff(offsets)
    # Zero-pad each text so that n-grams do not cross into the next one.
    starts = offsets[:-1] + (width - 1) * np.arange(len(n_words))
    n_windows = len(hashes) + (width - 1) * len(n_words)
    padded = np.zeros(n_windows + width, np.uint64)
    padded[concat_ranges(starts, n_words)] = hashes
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift + n_windows]
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return mix64(window_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(
        counts
    )


def hash_shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word shingles of ASCII-lowercased texts, without deduplicating them."""
    words = split_words(texts, lower=True)
    return hash_ngrams(words.hashes(), words.offsets, width)
