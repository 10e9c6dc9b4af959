"""Align two tokenizations of the same bytes by merging their end offsets with Merge Path (Odeh et al., IPDPSW 2012).

The merge is a path through the grid of A tokens and B tokens that advances past whichever token ends first. A binary
search along a grid diagonal finds where the path crosses it without performing the merge. Evenly spaced diagonals
therefore split the merge into independent, equal-sized partitions regardless of text length, and all partitions
are processed in lockstep with vectorized operations.
"""

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 64


class Overlaps(NamedTuple):
    """Ordered pairs of overlapping tokens ``a`` and ``b``. A pair ``closes`` its ``group`` if both end offsets match."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray
    closes: np.ndarray


def partition_merge_path(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count how many of the first ``d`` merged offsets come from A. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        a_first = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[a_first]] = middle[a_first] + 1
        high[active[~a_first]] = middle[~a_first]
    return low


def merge_token_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = PIECE_STEPS
) -> Overlaps:
    """Return the overlapping token pairs. Both offset arrays must be strictly increasing and end at the same value."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), partition_size)
    max_offset = a_ends.max(initial=0)
    # Pad the last partition with empty B tokens, which overlap nothing.
    a_bounds = np.concatenate([[0], a_ends, [max_offset + 1]])
    b_padded = np.append(b_ends, np.full(partition_size, max_offset))

    a = partition_merge_path(a_ends, b_ends, diagonals)
    b = diagonals - a
    num_closed = np.zeros(len(diagonals), np.int32)
    path, groups = np.empty((2, partition_size, len(diagonals)), np.int32)
    overlaps, closes = np.empty((2, partition_size, len(diagonals)), bool)
    for step in range(partition_size):
        a_end = a_bounds[1:].take(a)
        b_end = b_padded.take(b)
        path[step], groups[step] = a, num_closed
        overlaps[step], closes[step] = a_bounds.take(a) < b_end, a_end == b_end
        a = a + (a_end <= b_end)
        b = b + (a_end > b_end)
        num_closed = num_closed + closes[step]

    # Group ids start at 0 in each partition. Offset them so its first group continues the one previously left open.
    groups += num_closed.cumsum(dtype=np.int32) - num_closed
    steps = np.flatnonzero(overlaps.T)
    a, group, closes = (
        values.T.ravel().take(steps) for values in (path, groups, closes)
    )
    return Overlaps(a, steps - a, group, closes)
