import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namelink.functions.alignment import best_window_ratio, lcs_length
from namelink.functions.scores import (
    partial_score,
    token_set_score,
    token_sort_score,
    weighted_score,
)
from tests.brute_force import text
from tests.support import assert_df_rows, collect_rows

SCORERS = [token_sort_score, token_set_score, partial_score, weighted_score]

# Token sort, token set, partial and weighted scores for representative pairs.
EXPECTED_SCORES = {
    ("hello world", "hello world"): (100, 100, 100, 100),
    ("hello world", "world hello"): (100, 100, 62.5, 92.5),
    ("hello world", "hello"): (62.5, 100, 100, 85),
    ("hello world", "goodbye"): (33.3333, 33.3333, 42.8571, 35.2381),
    ("jane smith", "john smith"): (80, 80, 82.3529, 80.4706),
    ("john doe", "john smith"): (44.4444, 66.6667, 76.9231, 59.8291),
    ("cold bolt", "old bolt"): (94.1176, 94.1176, 100, 95.2941),
    ("walmort", "wal mort"): (53.3333, 53.3333, 85.7143, 59.8095),
    ("a a b", "a b"): (75, 100, 100, 90),
    ("", ""): (100, 0, 100, 60),
    ("", "a"): (0, 0, 0, 0),
    (" ", "a b"): (0, 0, 100, 20),
    (None, "a"): (None, None, None, None),
}

TEXTS = st.one_of(
    st.text("ab é𐐨", max_size=12), st.text("abc", min_size=120, max_size=150)
)


def score_pairs(spark, pairs):
    return spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", *[scorer("a", "b") for scorer in SCORERS]
    )


def test_known_scores_in_both_argument_orders(spark):
    for a, b, *scores in collect_rows(
        score_pairs(
            spark, [*EXPECTED_SCORES, *[pair[::-1] for pair in EXPECTED_SCORES]]
        )
    ):
        assert scores == pytest.approx(
            EXPECTED_SCORES.get((a, b)) or EXPECTED_SCORES[b, a], abs=1e-4
        ), (a, b)


def test_random_pair_scores_match_reference(spark):
    rng = random.Random(1)
    pairs = [
        tuple("".join(rng.choices("aabB  ｚ𐐨\n", k=rng.randrange(25))) for _ in "ab")
        for _ in range(1500)
    ]
    reference_scorers = [
        text.sort_score,
        text.set_score,
        text.partial_score,
        text.score,
    ]
    assert_df_rows(
        score_pairs(spark, pairs),
        [(*pair, *[scorer(*pair) for scorer in reference_scorers]) for pair in pairs],
    )


def test_scores_at_or_above_floor_are_unchanged(spark):
    pairs_df = spark.createDataFrame(
        list(EXPECTED_SCORES), "a string, b string"
    ).dropna()
    for full_score, pruned_score in collect_rows(
        pairs_df.select(weighted_score("a", "b"), weighted_score("a", "b", floor=85))
    ):
        assert pruned_score == full_score if full_score >= 85 else pruned_score < 85


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=8))
def test_alignment_matches_dp_reference(pairs):
    # Spark passes slices of larger Arrow arrays, so use sliced input here too.
    a, b = (pa.array(["left out", *side]).slice(1) for side in zip(*pairs))
    expected_lengths = [text.lcs_length_dp(*pair) for pair in pairs]
    assert (
        lcs_length(a, b).tolist()
        == expected_lengths
        == [text.lcs(*pair) for pair in pairs]
    )
    assert best_window_ratio(a, b).tolist() == [
        text.partial_score(*pair) for pair in pairs
    ]


def test_mixed_length_batch_matches_dp_reference():
    rng = random.Random(3)
    pairs = [
        ["".join(rng.choices("abcd 𐐨", k=size + extra)) for extra in (0, 9)]
        for size in (400, 5, 251, 250)
    ]
    assert lcs_length(*map(pa.array, zip(*pairs))).tolist() == [
        text.lcs_length_dp(*pair) for pair in pairs
    ]


def test_long_strings_are_not_truncated():
    rng = random.Random(2)
    long_text = "".join(rng.choices("abcdefgh", k=5000))
    a = pa.array([long_text + "x", long_text + "needle"])
    b = pa.array([long_text[::-1], "needle"])
    assert lcs_length(a, b).tolist() == [text.lcs(long_text, long_text[::-1]), 6]
    assert best_window_ratio(a, b)[1] == 100
