"""Longest common subsequence (LCS) metrics for string pairs, which Spark has no built-in function for.

``levenshtein`` is not a substitute: it counts a substitution as one edit, whereas these scores
count two. Both metrics use the seaweed combing algorithm (Tiskin, "Semi-local string comparison",
2008), which aligns one string with every substring of another in a single pass. It needs only
element-wise operations, so NumPy can vectorize it over an Arrow batch, for strings of any length.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pairs are processed in groups of about this many characters so that each group fits in the CPU cache.
_CHARACTERS_PER_GROUP = 1 << 16
# Above this length, the bit-parallel algorithm computes a plain LCS faster than seaweed combing.
_LONG_TEXT_LENGTH = 250

_MetricFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def lcs_length(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Return the LCS length of each pair."""
    lcs = np.empty(len(a))
    is_long = np.minimum(text_lengths(a), text_lengths(b)) > _LONG_TEXT_LENGTH
    lcs[is_long] = list(
        map(
            _bit_parallel_lcs,
            a.filter(is_long).to_pylist(),
            b.filter(is_long).to_pylist(),
        )
    )
    a, b = a.filter(~is_long), b.filter(~is_long)
    lcs[~is_long] = _measure_unequal_pairs(
        a, b, lambda origins, *_: (origins < 0).sum(axis=0), if_equal=text_lengths(a)
    )
    return lcs


def best_window_ratio(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Return the maximum 200 * LCS / (sum of lengths) of the shorter string against a sliding window of the longer.

    The window may be clipped at either end. Strings of equal length are compared in both directions.
    """
    ratios = _measure_unequal_pairs(a, b, _best_window_score, if_equal=100.0)
    same_len = text_lengths(a) == text_lengths(b)
    ratios[same_len] = np.maximum(
        ratios[same_len],
        _measure_unequal_pairs(
            b.filter(same_len), a.filter(same_len), _best_window_score, 100.0
        ),
    )
    return ratios


def text_lengths(texts: pa.Array) -> np.ndarray:
    """Return the number of code points in each text."""
    return pc.utf8_length(texts).to_numpy()


def to_code_points(
    texts: pa.Array | pa.ChunkedArray, separator: str = ""
) -> np.ndarray:
    """Join the texts with ``separator`` and return the code points as a flat array."""
    return np.frombuffer(
        separator.join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
        np.int32,
    )


def _bit_parallel_lcs(a: str, b: str) -> int:
    """Compute the bit-parallel LCS length (Allison and Dix, 1986). Each zero bit in ``row`` is a matched character."""
    char_masks = defaultdict(int)
    for position, char in enumerate(a):
        char_masks[char] |= 1 << position
    row = -1
    for char in b:
        matched = row & char_masks[char]
        row = (row + matched) | (row - matched)
    return (~row).bit_count()


def _measure_unequal_pairs(
    a: pa.Array, b: pa.Array, metric_fn: _MetricFn, if_equal: np.ndarray | float
) -> np.ndarray:
    """Bucket unequal pairs by length and apply ``metric_fn`` to their semi-local LCS. Equal pairs get ``if_equal``."""
    result = np.full(len(a), if_equal, float)
    texts = pa.concat_arrays([a, b])
    codes = to_code_points(texts)
    lengths = text_lengths(texts)
    codes = (
        codes.astype(np.int16)
        if codes.max(initial=0) <= np.iinfo(np.int16).max
        else codes
    )
    offsets = lengths.cumsum() - lengths

    pair_idx = np.flatnonzero(pc.not_equal(a, b))
    a_is_longer = lengths[pair_idx] > lengths[pair_idx + len(a)]
    short_idx = pair_idx + len(a) * a_is_longer
    long_idx = pair_idx + len(a) * ~a_is_longer
    short = lengths[short_idx]
    long = lengths[long_idx]
    bucket_ids = 64 * np.ceil(2 * np.log2(long + 8)) + np.floor(
        np.log2((long + 16) / (short + 16))
    )
    for bucket_id in np.unique(bucket_ids):
        bucket_rows = np.flatnonzero(bucket_ids == bucket_id)
        num_groups = min(
            len(bucket_rows), long[bucket_rows].sum() // _CHARACTERS_PER_GROUP + 1
        )
        for rows in np.array_split(
            bucket_rows[long[bucket_rows].argsort()], num_groups
        ):
            origins = _compute_semi_local_lcs(
                _build_padded_matrix(
                    codes, offsets[short_idx[rows]], short[rows], filler=-1
                ),
                _build_padded_matrix(
                    codes, offsets[long_idx[rows]], long[rows], filler=-2
                ),
            )
            result[pair_idx[rows]] = metric_fn(origins, short[rows], long[rows])
    return result


def _build_padded_matrix(
    codes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, filler: int
) -> np.ndarray:
    """Build a code point matrix with one column per text, padded with the non-matching sentinel ``filler``."""
    positions = np.arange(max(lengths.max(), 1))[:, None]
    return np.where(
        positions < lengths, codes.take(offsets + positions, mode="clip"), filler
    )


def _compute_semi_local_lcs(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Run seaweed combing and return the origin of the strand ending at each position of the longer string.

    The LCS length of the shorter string and ``longer[start:stop]`` is the number of positions in that
    slice whose origin is less than ``start``. Strands that enter from the left edge have negative origins.
    """
    (height, num_pairs), width = shorter.shape, len(longer)
    strand_ids = np.arange(height + width, dtype=np.min_scalar_type(height + width))
    horizontal, vertical = np.split(
        np.repeat(strand_ids[:, None], num_pairs, axis=1), [height]
    )
    reversed_shorter = shorter[::-1].copy()
    for diagonal in range(1 - height, width):
        columns = slice(max(diagonal, 0), min(diagonal + height, width))
        rows = slice(columns.start - diagonal, columns.stop - diagonal)
        left, top = horizontal[rows], vertical[columns]
        should_swap = (reversed_shorter[rows] == longer[columns]) | (left > top)
        xor_mask = (left ^ top) * should_swap.view(np.uint8)
        left ^= xor_mask
        top ^= xor_mask
    return vertical.astype(np.int32) - height


def _best_window_score(
    origins: np.ndarray, short: np.ndarray, long: np.ndarray
) -> np.ndarray:
    """Return the best window ratio for each pair, given the lengths ``short`` and ``long`` of its strings.

    Each position adds 1 to the LCS of a contiguous range of window starts, so a prefix sum gives every window's LCS.
    """
    (width, num_pairs), max_overhang = origins.shape, short.max()
    window_starts = np.arange(-max_overhang, width + 1, dtype=np.int32)[:, None]
    first_window = window_starts[max_overhang + 1 :] - short
    range_starts = np.where(
        origins < 0, first_window, np.maximum(first_window, origins + 1)
    )
    flat_idx = (range_starts + max_overhang) * num_pairs + np.arange(num_pairs)
    prefix_sums = (
        np.bincount(flat_idx.ravel(), minlength=len(window_starts) * num_pairs)
        .reshape(-1, num_pairs)
        .cumsum(axis=0)
    )
    lcs = prefix_sums - np.maximum(window_starts, 0)
    window_lengths = np.minimum(window_starts + short, long) - np.maximum(
        window_starts, 0
    )
    return (200.0 * lcs / np.maximum(short + window_lengths, 1)).max(axis=0)
