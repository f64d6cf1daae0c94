"""NumPy helpers for ragged arrays, stored as concatenated segments and their start offsets."""

import numpy as np
import zstandard

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each of ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of ``columns`` changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the index of the nearest run start at or before each element."""
    return np.maximum.accumulate(np.where(is_start, np.arange(len(is_start)), 0))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted union of spans. Adjacent spans are merged, except across segment boundaries."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = run_start_mask(segment_ids_at(offsets, starts))
    is_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by sorted, non-overlapping spans."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash so that the values' sort order and remainders are pseudorandom."""
    mixed = values.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


def byte_shuffle(records: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress records. Grouping bytes by significance helps small numbers compress."""
    planes = np.frombuffer(records.tobytes(), np.uint8).reshape(-1, records.itemsize).T
    stream = zstandard.ZstdCompressor(level=2).compressobj(records.nbytes)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def from_planes(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode records encoded by ``byte_shuffle``."""
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.ravel()
        .view(dtype)
    )


def compress(values: np.ndarray) -> bytes:
    """Compress a numeric array to bytes, prefixed with its dtype."""
    return values.dtype.str.encode() + byte_shuffle(values)


def decompress_array(packed: bytes) -> np.ndarray:
    """Decode the output of ``compress`` into a flat array."""
    return from_planes(packed[3:], np.dtype(packed[:3].decode()))
