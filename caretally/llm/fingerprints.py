"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once: the high bits select a bin, and each bin keeps its minimum hash. Empty
bins are filled using optimal densification (Shrivastava, 2017). Only a few low bits of each
bin are stored, and comparisons correct for random collisions (Li and König, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import GOLDEN_GAMMA, offsets_to_segment_ids, mix64, to_lists
from caretally.llm.batches import map_text, as_utf8_text
from caretally.llm.successors import with_successors
from caretally.llm.words import SHINGLE_WORDS, hash_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints of ``bins * bits`` bits over shingles of ``width`` words.

    Both operations are column expressions, so they need no shuffle and handle duplicate rows, other
    columns and empty input like any other expression. With the defaults, a fingerprint is 128 bytes
    and the similarity estimate has a standard error of at most 0.034.
    """

    bins: int = 256
    bits: int = 4
    width: int = SHINGLE_WORDS

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "Take 1, 2, 4, 8 or 16 bits, and bins that fill whole 64-bit words."
            )

    def fingerprint(self, text: str) -> Column:
        """Compute the fingerprint of each full text in a column as an array of packed 64-bit words.

        Texts with the same set of shingles have the same fingerprint. A text of fewer than
        ``width`` words is one shingle. Null, empty and blank texts all share one fingerprint.
        """
        return map_text(
            text, lambda texts: self._pack(self._minima(texts)), "array<long>"
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(int(np.uint64(lowest_bits).view(np.int64)))

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(mask)
            )

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _minima(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets = hash_shingles(texts, self.width)
        minima = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima.ravel(),
            offsets_to_segment_ids(offsets) * self.bins + self._bin(hashes),
            hashes,
        )
        minima[(minima == _EMPTY_BIN).all(axis=1)] = 0
        return self._densified(minima)

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence."""
        dense = minima.copy()
        text_idx, bin_idx = np.nonzero(minima == _EMPTY_BIN)
        n_attempts = 0
        while len(text_idx):
            attempts = n_attempts + np.arange(
                min(self.bins, 1 + _PROBE_BATCH_SIZE // len(text_idx))
            )
            probe_keys = (attempts * self.bins + bin_idx[:, None] + 1).astype(np.uint64)
            candidates = minima[
                text_idx[:, None], self._bin(mix64(probe_keys * GOLDEN_GAMMA))
            ]
            fill_values = candidates[
                np.arange(len(text_idx)), (candidates != _EMPTY_BIN).argmax(axis=1)
            ]
            dense[text_idx, bin_idx] = fill_values
            text_idx = text_idx[fill_values == _EMPTY_BIN]
            bin_idx = bin_idx[fill_values == _EMPTY_BIN]
            n_attempts += len(attempts)
        return dense

    def _bin(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)).view(np.int64) * self.bins) >> 32

    def _pack(self, minima: np.ndarray) -> pa.ListArray:
        # Salt each bin so that bins densified from the same hash do not have correlated collisions.
        salted = mix64(
            minima + np.arange(1, self.bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        low_bits = (salted & np.uint64(2**self.bits - 1)).reshape(-1, 64 // self.bits)
        packed_words = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=1
        )
        offsets = self.bins * self.bits // 64 * np.arange(len(minima) + 1)
        return to_lists(packed_words.view(np.int64), offsets)


def compare_with_edits(
    docs: DataFrame,
    edit_fn: Callable[[Column, Column], Column],
    hasher: MinHasher = MinHasher(),
    text: str = "text",
) -> DataFrame:
    """Compare each document with an edited copy and the next document, to calibrate a threshold.

    ``edit_fn`` builds the copy from a row's text and the text of the next ``doc_id``, wrapping around
    after the last. Each output row has the original ``text`` and ``edited`` copy, their
    ``fingerprint`` and ``edited_fingerprint``, and the similarities ``near_edited`` and ``near_next``.

    Null text is treated as empty, and each text is hashed once without truncation. Null ids sort
    last, and duplicate rows are ordered consecutively. Empty input gives empty output, and other
    columns are dropped.
    """
    df = docs.select("doc_id", F.coalesce(as_utf8_text(text), F.lit("")).alias("text"))
    df = df.withColumn("fingerprint", hasher.fingerprint("text"))
    return (
        with_successors(df, ["text", "fingerprint"])
        .withColumn("edited", edit_fn(F.col("text"), F.col("next.text")))
        .withColumn("edited_fingerprint", hasher.fingerprint("edited"))
        .withColumn("near_edited", hasher.likeness("fingerprint", "edited_fingerprint"))
        .withColumn("near_next", hasher.likeness("fingerprint", "next.fingerprint"))
        .drop("next")
    )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))
