"""The similarity join finds every pair, tested on synthetic names at the boundaries of its filters."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from namelink.functions.scores import ROUNDING_SLACK, compute_unrounded_scores
from namelink.functions.signatures import SignatureScheme
from namelink.operators.candidates import generate_candidate_pairs, estimate_join_cost
from namelink.operators.records import distinct_names
from namelink.operators.similarity import similarity_join, similar_pairs
from namelink.session import materialize
from namelink.sources.tables import read_table
from tests.brute_force import text
from tests.support import assert_df_rows


def generate_near_duplicate_names(seed, families):
    """Generate groups of names that differ by evenly spaced or random edits and reordered, repeated or extra words."""
    rng = random.Random(seed)
    names = {"", " ", "  ", "a", "aa", "a a a a a a", "a ab ac ad", "ab ab", "abab"}
    for _ in range(families):
        alphabet = rng.choice(
            ["abc", "abcdefgh", "abcdefghijklmnopqrstuvwxyz", "aé𐐨𐐩ｚB\n"]
        )
        base = " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 14)))
            for _ in range(rng.choice([1, 1, 2, 3, 9]))
        )
        names.add(base)
        for step in (3, 4, 5):
            offset = rng.randrange(step)
            names.add(
                "".join(
                    letter
                    for index, letter in enumerate(base)
                    if index % step != offset
                )
            )
        for _ in range(6):
            words = base.split(" ") + rng.choice(
                [[], [], ["inc"], [base.split(" ")[0]], [""]]
            )
            letters = list(" ".join(rng.sample(words, len(words))))
            for _ in range(rng.randrange(2 + len(letters) // 4)):
                position = rng.randrange(len(letters) + 1)
                letters[position : position + rng.randrange(2)] = rng.choices(
                    alphabet + " ", k=rng.randrange(2)
                )
            names.add("".join(letters))
    return sorted(names)


def generate_common_word_names(seed, count):
    """Generate names from a few similar words, so shared words occur in any position, repeat and dominate the name."""
    rng = random.Random(seed)
    words = [
        "a",
        "b",
        "ab",
        "inc",
        "incx",
        "kwww",
        "mwww",
        "owww",
        "lmmm",
        "nmmm",
        "printing",
        "prnting",
        "x" * 14,
    ]
    words += ["".join(rng.choices("abcdz", k=rng.randint(2, 7))) for _ in range(8)]
    long_names = [f"inc {'w' * length}" for length in (190, 196, 197, 230)]
    return {" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(count)} | {
        "w" * 197,
        *long_names,
    }


NAMES = sorted(
    {
        *generate_near_duplicate_names(seed=3, families=40),
        *generate_common_word_names(seed=4, count=250),
    }
)


@pytest.fixture(scope="module")
def scores():
    return [
        (a, b, score)
        for a, matches in text.neighbours(NAMES, 55).items()
        for b, score in matches.items()
    ]


def make_names_df(spark, names):
    return materialize(
        spark.createDataFrame([(name,) for name in names], "name string")
    )


@pytest.mark.parametrize("threshold", [55, 70, 74, 80, 84, 85, 90, 97, 100])
def test_self_join_matches_brute_force(spark, scores, threshold):
    expected_rows = [
        (a, b, score) for a, b, score in scores if a < b and score >= threshold
    ]
    assert_df_rows(similar_pairs(make_names_df(spark, NAMES), threshold), expected_rows)


@pytest.mark.parametrize("tile_size", [7, 10_000])
def test_two_table_join_with_and_without_tiling(spark, scores, monkeypatch, tile_size):
    monkeypatch.setattr("namelink.operators.candidates.MAX_TILE_SIZE", tile_size)
    left, right = set(NAMES[::2]), set(NAMES[::3])
    expected_rows = [
        (a, b, score)
        for a, b, score in scores
        if a in left and b in right and score >= 80
    ]
    assert_df_rows(
        similarity_join(make_names_df(spark, left), make_names_df(spark, right), 80),
        expected_rows,
    )


def test_tiling_and_blocking_do_not_drop_or_duplicate_pairs(spark, scores, monkeypatch):
    monkeypatch.setattr("namelink.operators.candidates.MAX_TILE_SIZE", 9)
    blocks = {None: set(NAMES[::2]), "": set(NAMES[::3]), "x": set(NAMES)}
    names_df = spark.createDataFrame(
        [(block, name) for block in blocks for name in blocks[block]],
        "block string, name string",
    )
    expected_rows = [
        (block, a, b, score)
        for a, b, score in scores
        for block in blocks
        if a < b and score >= 85 and {a, b} <= blocks[block]
    ]
    assert_df_rows(
        similar_pairs(materialize(names_df), block_by=["block"]), expected_rows
    )


@pytest.mark.parametrize("threshold", [75, 80, 85, 93])
def test_repeated_signature_extension_preserves_all_pairs(scores, threshold):
    scheme = SignatureScheme(threshold)
    signatures = scheme.first_signatures(NAMES)
    for _ in range(3):
        is_extendable = signatures["ways"].to_numpy() > 0
        extended = scheme.longer(parents := signatures.filter(is_extendable))
        extended = extended.set_column(
            0, "owner", parents["owner"].take(extended["owner"])
        )
        signatures = pa.concat_tables([signatures.filter(~is_extendable), extended])
    rows = zip(
        *signatures.select(["owner", "key", "lead_in", "skipped", "spare"])
        .to_pydict()
        .values()
    )
    rows_by_owner = text.group_by(rows, lambda row: row[0])
    signatures_by_name = {
        NAMES[owner]: text.group_by(owner_rows, lambda row: row[1])
        for owner, owner_rows in rows_by_owner.items()
    }

    def is_candidate_pair(a, b):
        same_key_pairs = (
            (sig_a, sig_b)
            for key in a.keys() & b.keys()
            for sig_a in a[key]
            for sig_b in b[key]
        )
        return any(
            (sig_a[2] is None or sig_a[2] != sig_b[2]) and sig_a[3] <= sig_b[4]
            for sig_a, sig_b in same_key_pairs
        )

    assert [
        (a, b)
        for a, b, score in scores
        if a <= b
        and score >= threshold
        and not is_candidate_pair(signatures_by_name[a], signatures_by_name[b])
    ] == []


@pytest.mark.parametrize("threshold", [76, 85])
def test_join_finds_all_pairs_when_tasks_extend_every_key(
    spark, scores, monkeypatch, threshold
):
    monkeypatch.setattr("namelink.operators.candidates.PAIRS_PER_SIGNATURE", 0)
    left, right = set(NAMES[::2]), set(NAMES[::3])
    expected_rows = [(a, b, score) for a, b, score in scores if score >= threshold]
    assert_df_rows(
        similar_pairs(make_names_df(spark, NAMES), threshold),
        [pair for pair in expected_rows if pair[0] < pair[1]],
    )
    joined_df = similarity_join(
        make_names_df(spark, left), make_names_df(spark, right), threshold
    )
    assert_df_rows(
        joined_df,
        [pair for pair in expected_rows if pair[0] in left and pair[1] in right],
    )


def test_join_cost_scales_subquadratically(spark, data_root):
    record_dfs = [
        read_table(spark, f"{data_root}/{scale}", "supplier_records")
        for scale in ("sf0.01", "sf0.1")
    ]
    small_cost, large_cost = (
        estimate_join_cost(distinct_names(df), 85) for df in record_dfs
    )
    assert (
        large_cost.tested_pairs < 25 * small_cost.tested_pairs
        and large_cost.signatures < 25 * small_cost.signatures
    )


def test_unrounded_scores_match_reference(scores):
    a, b, expected_scores = zip(*scores)
    actual_scores = compute_unrounded_scores(
        pa.array(a), pa.array(b), np.array(expected_scores)
    )
    assert np.abs(actual_scores - expected_scores).max() < ROUNDING_SLACK


def test_name_hash_collisions_do_not_affect_results(spark, scores, monkeypatch):
    for module in ("candidates", "similarity"):
        monkeypatch.setattr(
            f"namelink.operators.{module}.name_id", lambda _: xxhash64("name") % 40
        )
    assert_df_rows(
        similar_pairs(make_names_df(spark, NAMES)),
        [(a, b, score) for a, b, score in scores if a < b and score >= 85],
    )


def test_join_prunes_candidates_and_avoids_cross_join(spark, data_root):
    names_df = distinct_names(
        read_table(spark, f"{data_root}/sf0.01", "supplier_records")
    )
    pairs_df = similar_pairs(names_df)
    assert generate_candidate_pairs(names_df, None, 85).count() < 2 * pairs_df.count()
    plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_anchor_length_increases_with_threshold():
    assert [
        SignatureScheme(threshold).anchor for threshold in (70, 75, 80, 85, 100)
    ] == [1, 2, 2, 3, 4]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similar_pairs(make_names_df(spark, ["a"]), 101)
