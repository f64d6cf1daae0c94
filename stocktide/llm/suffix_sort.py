"""Sparse suffix array construction by merge sort, with logarithmic-time suffix comparisons.

Polynomial prefix hashes allow two substrings to be compared in constant time (Karp and Rabin, 1987), so binary
search finds the longest common extension of two suffixes. The next byte determines their order. The result is
verified against the raw bytes, and the sort is retried with a different hash if a collision occurred.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from stocktide.llm.arrays import lengths_to_offsets, concat_ranges, run_start_indices

# The product of two residues must fit in 63 bits.
PRIME = 2**31 - 1


class Suffixes(NamedTuple):
    """Suffixes of ``data``, truncated to ``lengths``, in contiguous groups. ``opens`` marks the start of each group."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    opens: np.ndarray

    def byte_at(self, suffix_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return each suffix's byte at the given depth, or -1 past the end of the suffix."""
        byte_values = self.data.take(
            self.starts[suffix_ids] + depths, mode="clip"
        ).astype(np.int16)
        return np.where(depths < self.lengths[suffix_ids], byte_values, -1)


class SuffixArray(NamedTuple):
    """The sorted suffixes of each group, and each one's longest common prefix (LCP) length with its predecessor there."""

    order: np.ndarray
    lcp: np.ndarray


def sort_suffixes(
    suffixes: Suffixes, hashes: Iterable[tuple[int, int]] | None = None
) -> SuffixArray:
    """Build the exact suffix array of each group. ``hashes`` gives the (base, prime) pairs to try, random by default."""
    non_first = np.flatnonzero(~suffixes.opens)
    for base, prime in hashes or _random_hash_params():
        hashed = _HashedSuffixes(suffixes, base, prime)
        order = hashed.merge_sort()
        lcp = np.zeros(len(order), np.int64)
        lcp[non_first] = hashed.common_extension(order[non_first - 1], order[non_first])
        if _verify_suffix_order(
            suffixes, order[non_first - 1], order[non_first], lcp[non_first]
        ):
            return SuffixArray(order, lcp)
    raise ArithmeticError("every hash function collided")


class _HashedSuffixes:
    def __init__(self, suffixes: Suffixes, base: int, prime: int) -> None:
        self._suffixes, self._prime = suffixes, prime
        powers = np.ones(1, np.int64)
        while n_missing := len(suffixes.data) + 1 - len(powers):
            powers = np.append(
                powers,
                self._residue(powers[:n_missing] * pow(base, len(powers), prime)),
            )
        self._powers = powers
        self._prefixes = lengths_to_offsets(suffixes.data * powers[:-1])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair. Duplicates are common, so the full length is checked first."""
        starts = self._suffixes.starts
        lengths = self._suffixes.lengths
        lcp = np.minimum(lengths[left], lengths[right])
        mismatched = np.flatnonzero(~self._equal(starts[left], starts[right], lcp))
        left_starts = starts[left[mismatched]]
        right_starts = starts[right[mismatched]]
        low = np.zeros(len(mismatched), np.int64)
        high = lcp[mismatched]
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_equal = self._equal(left_starts, right_starts, middle)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle)
        lcp[mismatched] = low
        return lcp

    def merge_sort(self) -> np.ndarray:
        """Merge sort all groups at once, bottom-up, binary searching the left run for each right-run suffix."""
        order = np.arange(len(self._suffixes.starts))
        index_in_group = order - run_start_indices(self._suffixes.opens)
        width = 1
        while len(right := np.flatnonzero(index_in_group & width)):
            middle = right - index_in_group[right] % width
            low, high = middle - width, middle.copy()
            active, probes = np.arange(len(right)), middle - 1
            while len(active):
                is_after_probe = self._in_order(order[probes], order[right[active]])
                low[active[is_after_probe]], high[active[~is_after_probe]] = (
                    probes[is_after_probe] + 1,
                    probes[~is_after_probe],
                )
                active = active[low[active] < high[active]]
                probes = (low[active] + high[active]) // 2
            merged = np.full_like(order, -1)
            # The running maximum keeps the result a permutation if hashes collide, and is otherwise a no-op.
            merged[np.maximum.accumulate(low) + right - middle] = order[right]
            merged[merged < 0] = np.delete(order, right)
            order, width = merged, 2 * width
        return order

    def _in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        return self._suffixes.byte_at(left, lcp) <= self._suffixes.byte_at(right, lcp)

    def _equal(
        self, left_starts: np.ndarray, right_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compare substrings by hash. Each hash is scaled by the power at its start offset, so cross-multiply them."""
        left_hashes, right_hashes = (
            self._residue(self._prefixes[starts + lengths] - self._prefixes[starts])
            for starts in (left_starts, right_starts)
        )
        return (
            self._residue(
                left_hashes * self._powers[right_starts]
                - right_hashes * self._powers[left_starts]
            )
            == 0
        )

    def _residue(self, values: np.ndarray) -> np.ndarray:
        """Compute ``values % prime`` using floor division, which NumPy vectorizes."""
        return values - values // self._prime * self._prime


def _random_hash_params() -> Iterator[tuple[int, int]]:
    rng = np.random.default_rng()
    while True:
        yield int(rng.integers(256, PRIME - 1)), PRIME


def _verify_suffix_order(
    suffixes: Suffixes, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check that adjacent suffixes share ``lcp`` bytes, after which they are in ascending order or both end."""
    data, starts = suffixes.data, suffixes.starts
    left_bytes = suffixes.byte_at(left, lcp)
    right_bytes = suffixes.byte_at(right, lcp)
    is_sorted = ((left_bytes < right_bytes) | (left_bytes < 0)).all()
    return is_sorted and np.array_equal(
        data[concat_ranges(starts[left], lcp)], data[concat_ranges(starts[right], lcp)]
    )
