"""NumPy utilities for hashing, counting and searching."""

import numpy as np

from namelink.functions.runs import find_run_starts

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RangeHashes:
    """Position-independent polynomial hashes of ranges of a sequence, each computed in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, _BASE_INVERSE, np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[start, end)``."""
        return mix_hash(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hashes of all sliding windows of size ``length``, in order."""
        starts = np.arange(len(self._sums) - length)
        return self.between(starts, starts + length)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    return np.unique(values, return_counts=True)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort non-negative 64-bit values, and the sorted values.

    NumPy's ``sort`` is much faster than ``argsort``, so each value's index is packed into the low bits of its sort key.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    order = values.view(np.uint64) >> dropped_bits
    order <<= index_bits
    order |= np.arange(len(values), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, (1 << index_bits) - 1, out=order).view(np.int64)
    sorted_values = values.take(order)
    if dropped_bits and (sorted_values[1:] < sorted_values[:-1]).any():
        corrected_order = sorted_values.argsort(kind="stable")
        return order.take(corrected_order), sorted_values.take(corrected_order)
    return order, sorted_values


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-negative array, and each input value's index into them."""
    order, sorted_values = sort_with_indices(values.ravel())
    starts = find_run_starts(sorted_values)
    codes = np.empty(len(order), np.int32)
    codes[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(order))
    )
    return sorted_values.take(starts), codes.reshape(values.shape)


def find_sorted(
    haystack: np.ndarray, needles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted ``haystack``, and return the indices of the matches in ``needles`` and in ``haystack``."""
    positions = np.searchsorted(haystack, needles)
    in_bounds = np.flatnonzero(positions < len(haystack))
    found = in_bounds[haystack[positions[in_bounds]] == needles[in_bounds]]
    return found, positions[found]


def grouped_cumsum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the inclusive cumulative sum of ``values``, reset at the start of each run of equal ``groups``."""
    sums = np.cumsum(values)
    starts = find_run_starts(groups)
    return sums - np.repeat(
        (sums - values)[starts], np.diff(starts, append=len(groups))
    )
