"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): select the seed (k-gram) with the minimum hash in each window.

Selection depends only on the window's contents, so identical windows select the same seed at the same offset.
The selected seeds are called anchors. Adjacent windows usually share an anchor.
"""

from typing import NamedTuple

import numpy as np

from stocktide.llm.arrays import run_start_mask, spans_to_mask, mix64

# Hash windows in chunks that fit in the CPU cache, which also bounds memory use regardless of text length.
_CHUNK_SIZE = 1 << 15
_HASH_BASE = 0x100000001B3


class Anchors(NamedTuple):
    """Each anchor's position and hash, and the span covered by the windows that selected it."""

    positions: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def winnow(units: np.ndarray, offsets: np.ndarray, window: int, seed: int) -> Anchors:
    """Return the anchors of all windows contained in a single text, in order. Ties go to the leftmost seed."""
    num_windows = len(units) - window + 1
    seeds_per_window = window - seed + 1
    fits_window = np.diff(offsets) >= window
    in_one_text = spans_to_mask(
        offsets[:-1][fits_window], offsets[1:][fits_window] - window + 1, len(units)
    )
    indices = np.arange(_CHUNK_SIZE + window, dtype=np.uint64)
    index_mask = np.uint64((1 << len(indices).bit_length()) - 1)
    powers, inverses = (
        np.cumprod(np.full_like(indices, base))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )

    runs = [(np.empty(0, np.int64),) * 3]
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        chunk = units[chunk_start : chunk_start + _CHUNK_SIZE + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = mix64(
            (prefix_sums[seed:] - prefix_sums[:-seed])
            * inverses[: len(chunk) - seed + 1]
        )
        # Pack the index into the low bits so that each window's minimum also encodes its position.
        minima = _sliding_minimum(
            hashes & ~index_mask | indices[: len(hashes)], seeds_per_window
        )
        valid = in_one_text[chunk_start : chunk_start + len(minima)]
        run_starts = np.flatnonzero(run_start_mask(minima, valid))
        selected = (minima[run_starts] & index_mask).astype(np.int64)
        runs.append(
            (
                chunk_start + run_starts,
                np.where(valid[run_starts], chunk_start + selected, -1),
                hashes[selected].view(np.int64),
            )
        )

    starts, positions, hashes = map(np.concatenate, zip(*runs))
    is_run_start = run_start_mask(positions)
    ends = np.append(starts[is_run_start], num_windows)[1:] + window - 1
    is_anchor = positions[is_run_start] >= 0
    return Anchors(
        positions[is_run_start][is_anchor],
        hashes[is_run_start][is_anchor],
        starts[is_run_start][is_anchor],
        ends[is_anchor],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
