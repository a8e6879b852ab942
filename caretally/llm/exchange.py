"""Vectorized computations for exchange clustering (Martin, Liermann and Ney, 1998).

Tokens are word ids in a circular sequence, so the first token follows the last. A word's *context*
is a sparse vector of neighbor counts: one cell per successor class, then one per predecessor class,
and a final cell for self-loops (the word following itself).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

# Minimum gain for a move, relative to the word's count, so rounding errors cannot trigger moves.
_MIN_GAIN = 1e-6
_LOOKUP_TABLE_SIZE = 64
_TOKENS_AT_ONCE = 1 << 16
_ROW_BATCH_SIZE = 1 << 10


def count_class_bigrams(
    tokens: np.ndarray, word_to_class: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the matrix of class bigram counts."""
    counts = np.zeros(n_classes**2, np.int64)
    for chunk in _iter_token_chunks(tokens):
        classes = word_to_class.take(chunk[1:])
        counts += np.bincount(
            classes[:-1] * n_classes + classes[1:], minlength=len(counts)
        )
    return counts.reshape(n_classes, n_classes)


def class_log_likelihood(between: np.ndarray) -> float:
    """Return the class-dependent term of the log-likelihood, given the class bigram counts."""
    return (
        _nlogn_delta(0, between).sum() - 2 * _nlogn_delta(0, between.sum(axis=1)).sum()
    )


class Contexts(NamedTuple):
    """Word contexts in CSR format: nonzero ``cells``, their ``counts`` and per-word ``offsets``."""

    cells: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        word_to_class: np.ndarray,
        n_classes: int,
        word_mask: np.ndarray,
    ) -> "Contexts":
        """Build the context counts for the words selected by ``word_mask``."""
        width = 2 * n_classes + 1
        key_dtype = np.promote_types(
            np.min_scalar_type(len(word_to_class) * width), np.uint32
        )
        keys = np.empty(2 * len(tokens), key_dtype)
        n_keys = 0
        for chunk in _iter_token_chunks(tokens):
            positions = np.flatnonzero(word_mask.take(chunk[1:-1]))
            prev_words, words, next_words = (
                chunk[shift:].take(positions) for shift in range(3)
            )
            base_keys = words.astype(key_dtype) * width
            next_keys = base_keys + np.where(
                words == next_words, width - 1, word_to_class.take(next_words)
            )
            prev_keys = (base_keys + word_to_class.take(prev_words) + n_classes)[
                words != prev_words
            ]
            start = n_keys
            n_keys = n_keys + len(next_keys) + len(prev_keys)
            np.concatenate([next_keys, prev_keys], out=keys[start:n_keys])
        (keys := keys[:n_keys]).sort()
        run_offsets = np.flatnonzero(
            np.concatenate([keys[:1] >= 0, keys[1:] != keys[:-1], [True]])
        )
        keys = keys.take(run_offsets[:-1])
        starts = np.searchsorted(
            keys, width * np.flatnonzero(word_mask).astype(key_dtype)
        )
        return cls(keys % width, np.diff(run_offsets), np.append(starts, len(keys)))


class MoveScorer:
    """Scores word moves between classes, given the class bigram counts of the current assignment."""

    def __init__(self, between: np.ndarray):
        self._n_classes = n_classes = len(between)
        self.width = 2 * n_classes + 1
        self._bigrams = _NLogNDelta(between.ravel())
        self._sizes = _NLogNDelta(between.sum(axis=1))
        # Map each (context cell, candidate class) pair to the class bigram it contributes to.
        bigram_ids = np.arange(n_classes**2).reshape(between.shape)
        self._targets = np.vstack([bigram_ids.T, bigram_ids, np.diagonal(bigram_ids)])

    def best(
        self, contexts: np.ndarray, current_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's best class and the log-likelihood gain from moving only that word.

        ``contexts`` has one row of ``width`` cells per word. On a tie, a word keeps its current class.
        """
        n_classes = self._n_classes
        width = self.width
        bigram_delta = self._bigrams
        next_counts = contexts[:, :n_classes]
        prev_counts = contexts[:, n_classes:-1]
        self_loops = contexts[:, -1]
        current_classes = current_classes.astype(np.intp)
        word_counts = next_counts.sum(axis=1) + self_loops
        current_idx = np.arange(len(current_classes)), current_classes

        # Sum per-cell gains for each candidate class. Factorize, as few (cell, count) pairs are distinct.
        nonzero_idx = np.flatnonzero(contexts > 0)
        codes, uniques = pd.factorize(
            contexts.ravel()[nonzero_idx] * width + nonzero_idx % width
        )
        cell_gains = bigram_delta(
            self._targets[uniques % width], uniques[:, None] // width
        )
        gains = _sum_row_segments(
            cell_gains, codes, np.searchsorted(nonzero_idx, width * current_idx[0])
        )
        codes, uniques = pd.factorize(word_counts)
        gains -= (2 * self._sizes(np.arange(n_classes), uniques[:, None]))[codes]

        # Correct for moves into a neighbor's class, where several cells add to the same bigram
        # and some of them also subtract from another.
        words, neighbor_classes = np.divmod(
            np.flatnonzero(next_counts + prev_counts > 0), n_classes
        )
        n_out = next_counts[words, neighbor_classes]
        n_in = prev_counts[words, neighbor_classes]
        n_loops = self_loops[words]
        diagonal_idx = neighbor_classes * n_classes + neighbor_classes
        out_idx = current_classes[words] * n_classes + neighbor_classes
        in_idx = neighbor_classes * n_classes + current_classes[words]
        gains[words, neighbor_classes] += (
            bigram_delta.jointly(diagonal_idx, n_out, n_in)
            + bigram_delta.jointly(diagonal_idx, n_out + n_in, n_loops)
            + bigram_delta.jointly(in_idx, next_counts[current_idx][words], -n_in)
            + bigram_delta.jointly(out_idx, prev_counts[current_idx][words], -n_out)
        )

        removal_deltas = (
            bigram_delta(out_idx, -n_out) + bigram_delta(in_idx, -n_in)
        ) * (out_idx != diagonal_idx)
        gains[current_idx] = (
            2 * self._sizes(current_classes, -word_counts)
            - np.bincount(words, removal_deltas, len(current_classes))
            - bigram_delta(
                current_classes * n_classes + current_classes,
                -(next_counts[current_idx] + prev_counts[current_idx] + self_loops),
            )
        )
        best_classes = gains.argmax(axis=1)
        net_gains = gains[current_idx[0], best_classes] - gains[current_idx]
        should_move = net_gains > _MIN_GAIN * word_counts
        return (
            np.where(should_move, best_classes, current_classes),
            net_gains * should_move,
        )


class _NLogNDelta:
    """Computes the change in n * log(n) as counts change, using a lookup table for small changes."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        self._table = _nlogn_delta(
            counts, np.arange(-_LOOKUP_TABLE_SIZE, _LOOKUP_TABLE_SIZE + 1)[:, None]
        ).ravel()

    def __call__(self, indices: np.ndarray, change: np.ndarray) -> np.ndarray:
        indices, change = np.broadcast_arrays(indices, change)
        deltas = self._table.take(
            (change + _LOOKUP_TABLE_SIZE) * len(self._counts) + indices, mode="clip"
        )
        large_idx = np.nonzero(np.abs(change) > _LOOKUP_TABLE_SIZE)
        deltas[large_idx] = _nlogn_delta(
            self._counts[indices[large_idx]], change[large_idx]
        )
        return deltas

    def jointly(
        self, indices: np.ndarray, one: np.ndarray, other: np.ndarray
    ) -> np.ndarray:
        """Return the interaction of two count changes: the joint delta minus the individual deltas."""
        interaction = np.zeros(len(indices))
        nonzero_idx = np.flatnonzero((one != 0) & (other != 0))
        indices = indices[nonzero_idx]
        one = one[nonzero_idx]
        other = other[nonzero_idx]
        interaction[nonzero_idx] = (
            self(indices, one + other) - self(indices, one) - self(indices, other)
        )
        return interaction


def _iter_token_chunks(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield cache-sized chunks of tokens, each padded with one neighboring token on both sides."""
    for start in range(0, len(tokens), _TOKENS_AT_ONCE):
        end = min(start + _TOKENS_AT_ONCE, len(tokens))
        yield np.concatenate(
            [tokens[[start - 1]], tokens[start:end], tokens[[end % len(tokens)]]]
        )


def _sum_row_segments(
    rows: np.ndarray, row_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum the selected rows per segment. Batching by segment length is faster than ``reduceat``."""
    lengths = np.diff(starts, append=len(row_indices))
    sums = np.empty((len(starts), rows.shape[1]))
    for length in np.unique(lengths):
        segment_ids = np.flatnonzero(lengths == length)
        batch_size = 1 + _ROW_BATCH_SIZE // length
        for batch in np.split(
            segment_ids, range(batch_size, len(segment_ids), batch_size)
        ):
            batch_indices = row_indices.take(starts[batch] + np.arange(length)[:, None])
            sums[batch] = rows.take(batch_indices, axis=0).sum(axis=0)
    return sums


def _nlogn_delta(counts: np.ndarray | int, added: np.ndarray) -> np.ndarray:
    """Return the change in n * log(n). Numerically stable for small additions to large counts."""
    old = np.maximum(counts, 1)
    new = np.maximum(counts + added, 1)
    return added * np.log(new) + counts * np.log1p((new - old) / old)
