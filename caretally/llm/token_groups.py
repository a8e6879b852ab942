"""A bitmap-based token-group matrix over one block of sets (Li, Yu and Koudas, 2021).

Similar sets are grouped together, whether or not they match. A query's overlap with a group's union
is an upper bound on its overlap with any member, so groups whose bound is too low are pruned.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from caretally.llm.arrays import GOLDEN_GAMMA, from_lists, offsets_to_segment_ids, mix64

# Limits on a group's member count, and on the size of its union relative to its smallest member.
MAX_GROUP_SIZE = 32
MAX_UNION_GROWTH = 2.5

# Maximum number of 64-bit words in the query bitmaps of one probe batch.
_PROBE_WORDS = 1 << 22
_SORTING_HASHES = 8


class Group(NamedTuple):
    """Consecutive members starting at ``first``, as bitmaps over only the ``words`` they use."""

    first: int
    words: np.ndarray
    members: np.ndarray
    union: np.ndarray


def compute_min_hashes(
    tokens: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return ``n_hashes`` MinHash values per set. Sets must be non-empty."""
    multipliers = mix64(
        np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)
    min_hashes = [
        np.minimum.reduceat(tokens.view(np.uint64) * m, offsets[:-1])
        for m in multipliers
    ]
    return np.column_stack(min_hashes)


class TokenGroupMatrix:
    """A similarity index over a batch of sets, each with a ``size`` and possibly shared ``tokens``.

    ``members`` holds the batch sorted by MinHash signature, so that similar sets are adjacent.
    """

    def __init__(self, members: pa.RecordBatch, threshold: Fraction):
        order = np.lexsort(
            compute_min_hashes(*from_lists(members["tokens"]), _SORTING_HASHES).T[::-1]
        )
        self.members = members.take(order)
        self._threshold = threshold
        self._sizes = self.members["size"].to_numpy()
        tokens, offsets = from_lists(self.members["tokens"])
        # Assign ids in order of first occurrence, so a group's tokens span few bitmap words.
        token_ids, vocabulary = pd.factorize(tokens)
        self._vocabulary = pd.Index(vocabulary)
        group_ranges = pairwise(_find_group_offsets(token_ids, offsets))
        self.groups = [
            _group(start, token_ids, offsets[start : end + 1])
            for start, end in group_ranges
        ]

    def links(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query rows, member rows and overlaps that meet the Jaccard threshold, per group."""
        n_words = len(self._vocabulary) // 64 + 1
        batch_size = max(_PROBE_WORDS // n_words, 1)
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            (tokens, offsets), sizes = (
                from_lists(batch["tokens"]),
                batch["size"].to_numpy(),
            )
            token_ids = self._vocabulary.get_indexer(tokens)
            query_rows = offsets_to_segment_ids(offsets)
            token_ids, query_rows = (
                token_ids[token_ids >= 0],
                query_rows[token_ids >= 0],
            )
            bitmaps = _build_bitmaps(
                (n_words, len(batch)), token_ids >> 6, query_rows, token_ids
            )
            for group in self.groups:
                member_sizes = self._sizes[
                    group.first : group.first + len(group.members), None
                ]
                shared = bitmaps[group.words] & group.union[:, None]
                upper_bounds = _popcount(shared)
                is_candidate = self._is_reached(
                    upper_bounds, sizes, np.maximum(upper_bounds, member_sizes.min())
                )
                if len(candidates := np.flatnonzero(is_candidate)):
                    shared = shared.take(candidates, axis=1)
                    overlaps = np.array(
                        [
                            _popcount(shared & member[:, None])
                            for member in group.members
                        ]
                    )
                    rows, matches = np.nonzero(
                        self._is_reached(overlaps, sizes[candidates], member_sizes)
                    )
                    yield start + candidates[matches], group.first + rows, overlaps[
                        rows, matches
                    ]

    def _is_reached(
        self, overlap: np.ndarray, query_size: np.ndarray, member_size: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (query_size + member_size) * numerator
        )


def _find_group_offsets(token_ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    starts = [0]
    token_to_group = np.full(len(token_ids), -1)
    union_size = 0
    min_size = len(token_ids)
    for member, (start, end) in enumerate(pairwise(offsets.tolist())):
        member_tokens = token_ids[start:end]
        union_size += np.count_nonzero(token_to_group[member_tokens] != starts[-1])
        min_size = min(min_size, len(member_tokens))
        if (
            member - starts[-1] == MAX_GROUP_SIZE
            or union_size > MAX_UNION_GROWTH * min_size
        ):
            starts.append(member)
            union_size = min_size = len(member_tokens)
        token_to_group[member_tokens] = starts[-1]
    return [*starts, len(offsets) - 1]


def _group(start: int, token_ids: np.ndarray, offsets: np.ndarray) -> Group:
    group_tokens = token_ids[offsets[0] : offsets[-1]]
    columns, words = pd.factorize(group_tokens >> 6)
    members = _build_bitmaps(
        (len(offsets) - 1, len(words)),
        offsets_to_segment_ids(offsets),
        columns,
        group_tokens,
    )
    return Group(start, words, members, np.bitwise_or.reduce(members))


def _build_bitmaps(
    shape: tuple, rows: np.ndarray, columns: np.ndarray, token_ids: np.ndarray
):
    """Set each token's bit. No bit is set twice, so addition is equivalent to OR, and faster."""
    bitmaps = np.zeros(shape, np.uint64)
    bits = np.uint64(1) << (token_ids & 63).astype(np.uint64)
    np.add.at(bitmaps.ravel(), rows * shape[1] + columns, bits)
    return bitmaps


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=0, dtype=np.int64)
