"""Ragged array helpers: variable-length segments stored as one flat NumPy array plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def select(values: np.ndarray, offsets: np.ndarray, mask: np.ndarray):
    """Filter each segment by ``mask``, and return the selected values and their new offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def distinct(values: np.ndarray, offsets: np.ndarray):
    """Return each segment's sorted distinct values, their offsets and their counts."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    runs = _run_offsets(values, offsets)
    return values[runs[:-1]], np.searchsorted(runs, offsets), np.diff(runs)


def weighted_distinct(values: np.ndarray, offsets: np.ndarray, weights: np.ndarray):
    """Like ``distinct``, but sum each value's weights instead of counting its occurrences."""
    order = np.empty(len(values), np.intp)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        order[start:end] = start + values[start:end].argsort()
    runs = _run_offsets(values := values[order], offsets)
    return (
        values[runs[:-1]],
        np.searchsorted(runs, offsets),
        segment_sums(weights[order], runs),
    )


def _run_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values within each segment."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Wrap flat values and offsets as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and offsets. Nulls are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap flat UTF-8 bytes and offsets as an Arrow string array."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow string array into UTF-8 bytes and offsets. Nulls are treated as empty."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments into an Arrow binary array, which transfers much faster than a list array."""
    values = np.ascontiguousarray(values)
    return to_strings(values, np.asarray(offsets) * values.itemsize).view(
        pa.large_binary()
    )


def from_bytes(
    packed: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``to_bytes`` array into values and offsets. ``dtype`` must match the original."""
    data, offsets = from_strings(packed.cast(pa.large_binary()).view(pa.large_string()))
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
