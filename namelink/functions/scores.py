"""Name similarity scores from 0 to 100. All are symmetric and return null if either name is null.

The scores are based on the *ratio* of two strings: 200 * LCS / (sum of their lengths), measured in code
points. In the column functions, Spark splits, sorts and intersects the tokens; only the alignment runs in Python.
"""

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_intersect, arrow_udf, when
from pyspark.sql.types import DoubleType

from namelink.functions.alignment import best_window_ratio, lcs_length, text_lengths
from namelink.functions.text import (
    ColumnOrName,
    as_column,
    has_words,
    join_sorted,
    words,
)

# Weights of the three components of the weighted score.
SORT_WEIGHT = 0.4
SET_WEIGHT = 0.4
PARTIAL_WEIGHT = 0.2

# The weighted score is rounded once, before ranking or thresholding, so floating-point error cannot affect results.
SCORE_DECIMALS = 6
# Tolerance that bounds on the unrounded score must include to account for that rounding.
ROUNDING_SLACK = 10.0**-SCORE_DECIMALS
# Score of a name with no tokens against itself, which is also its maximum score against any name.
WORDLESS_SCORE = 60.0


def token_sort_score(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the ratio of the two names after sorting their tokens, so that token order is ignored."""
    return _apply_arrow_metric(_ratio, *_token_sorted_names(a, b))


def token_set_score(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return a similarity score that ignores token order, duplicate tokens and extra tokens.

    Each name is rewritten as the shared tokens followed by its remaining tokens. The score is the higher of
    the ratio between the rewritten names and the ratio between the shared tokens and the shorter rewritten
    name, so a name whose tokens are a subset of the other's scores 100. A name with no tokens scores 0.
    """
    return _apply_arrow_metric(_token_set_ratio, *_split_word_sets(a, b))


def partial_score(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the best ratio of the shorter name against any window of the longer; 100 if it is a substring."""
    return _apply_arrow_metric(best_window_ratio, a, b)


def weighted_score(a: ColumnOrName, b: ColumnOrName, floor: float = 0) -> Column:
    """Return the weighted score used to rank all matches.

    Scoring stops early once a pair cannot reach ``floor``; such pairs get an unspecified score below ``floor``.
    """

    def score_batch(*texts: pa.Array) -> np.ndarray:
        return _compute_blended_scores(texts, floor)

    return F.round(
        _apply_arrow_metric(
            score_batch, *_token_sorted_names(a, b), *_split_word_sets(a, b), a, b
        ),
        SCORE_DECIMALS,
    )


def compute_unrounded_scores(
    a: pa.Array, b: pa.Array, floors: np.ndarray
) -> np.ndarray:
    """Compute the unrounded :func:`weighted_score` for tasks that select pairs on the fly. Names must be non-null."""

    @functools.cache
    def tokenize(name: str) -> tuple[str, set[str]]:
        sorted_tokens = sorted(filter(None, name.split(" ")))
        return " ".join(sorted_tokens), set(sorted_tokens)

    def build_metric_inputs(name_a: str, name_b: str) -> tuple[str, ...]:
        (sorted_a, tokens_a), (sorted_b, tokens_b) = tokenize(name_a), tokenize(name_b)
        return (
            sorted_a,
            sorted_b,
            *[
                " ".join(sorted(tokens))
                for tokens in (
                    tokens_a & tokens_b,
                    tokens_a - tokens_b,
                    tokens_b - tokens_a,
                )
            ],
        )

    texts = [
        pa.array(column, pa.string())
        for column in zip(*map(build_metric_inputs, a.to_pylist(), b.to_pylist()))
    ]
    return _compute_blended_scores([*texts, a, b], floors) if texts else np.zeros(0)


def blend_scores(
    sort_score: Column, set_score: Column, partial_match_score: Column
) -> Column:
    """Combine the three component scores into the weighted score."""
    return F.round(
        SORT_WEIGHT * sort_score
        + SET_WEIGHT * set_score
        + PARTIAL_WEIGHT * partial_match_score,
        SCORE_DECIMALS,
    )


def self_score(name: ColumnOrName) -> Column:
    """Return the weighted score of a name against itself, without computing an alignment."""
    return when(has_words(name), 100.0).otherwise(WORDLESS_SCORE)


def score_band(score: ColumnOrName, width: int = 5) -> Column:
    """Round the score down to a multiple of ``width``."""
    return (F.floor(as_column(score) / width) * width).cast("int")


def min_word_score(threshold: float) -> float:
    """Return the minimum mean of the token sort and token set scores that a pair needs to reach ``threshold``."""
    return max(threshold - ROUNDING_SLACK - 100 * PARTIAL_WEIGHT, 0) / (
        SORT_WEIGHT + SET_WEIGHT
    )


def _compute_blended_scores(
    texts: Sequence[pa.Array], floor: np.ndarray | float
) -> np.ndarray:
    """Compute weighted scores from the two token-sorted names, the three token sets and the two original names."""
    components = (
        (SORT_WEIGHT, _ratio, texts[:2]),
        (SET_WEIGHT, _token_set_ratio, texts[2:5]),
        (PARTIAL_WEIGHT, best_window_ratio, texts[5:]),
    )
    total = np.zeros(len(texts[0]))
    max_remaining = 100.0
    for weight, metric_fn, inputs in components:
        can_reach_floor = total + max_remaining >= floor - ROUNDING_SLACK
        total[can_reach_floor] += weight * metric_fn(
            *[text.filter(can_reach_floor) for text in inputs]
        )
        max_remaining -= 100 * weight
    return total


def _token_sorted_names(a: ColumnOrName, b: ColumnOrName) -> list[Column]:
    return [join_sorted(words(a)), join_sorted(words(b))]


def _split_word_sets(a: ColumnOrName, b: ColumnOrName) -> list[Column]:
    """Return the shared tokens, the tokens only in ``a`` and the tokens only in ``b``, each sorted and joined."""
    a, b = words(a), words(b)
    return [
        join_sorted(tokens)
        for tokens in (array_intersect(a, b), array_except(a, b), array_except(b, a))
    ]


def _ratio(a: pa.Array, b: pa.Array) -> np.ndarray:
    total_len = text_lengths(a) + text_lengths(b)
    return np.where(
        total_len > 0, 200 * lcs_length(a, b) / np.maximum(total_len, 1), 100.0
    )


def _token_set_ratio(
    shared: pa.Array, only_a: pa.Array, only_b: pa.Array
) -> np.ndarray:
    """Compute the token set ratio. The shared tokens and trailing space are a common prefix and need no alignment."""
    shared_len = text_lengths(shared)
    only_a_len = text_lengths(only_a)
    only_b_len = text_lengths(only_b)
    prefix_len = shared_len + (shared_len > 0)
    min_suffix_len = np.minimum(only_a_len, only_b_len)
    full_ratio = (
        200
        * (prefix_len + lcs_length(only_a, only_b))
        / np.maximum(2 * prefix_len + only_a_len + only_b_len, 1)
    )
    shared_ratio = (
        200 * shared_len / np.maximum(shared_len + prefix_len + min_suffix_len, 1)
    )
    return np.where(
        min_suffix_len > 0,
        np.maximum(full_ratio, shared_ratio),
        100.0 * (shared_len > 0),
    )


def _apply_arrow_metric(
    metric_fn: Callable[..., np.ndarray], *texts: ColumnOrName
) -> Column:
    """Apply ``metric_fn`` to the text columns as an Arrow UDF, returning null where any input is null."""

    def compute_metric(*batches: pa.Array) -> pa.Array:
        any_null = np.any([batch.is_null() for batch in batches], axis=0)
        return pa.array(
            metric_fn(*[batch.fill_null("") for batch in batches]), mask=any_null
        )

    # Mark the UDF as nondeterministic so that a filter on the result does not make Spark evaluate it twice.
    return arrow_udf(compute_metric, DoubleType()).asNondeterministic()(*texts)
