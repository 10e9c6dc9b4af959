"""Tests for conversation repair. All turns are synthetic."""

import itertools
import random

import pytest
from hypothesis import given, strategies

from namelink.llm.conversations import (
    repair_conversations,
    explode_repaired_turns,
    summarize_repairs,
)
from namelink.llm.lattice import Layer, Step, find_shortest_path, collapse_layers
from namelink.llm.turn_edits import EditCosts
from namelink.session import materialize
from tests.llm.plain_repair import reference_reports
from tests.support import assert_df_rows, collect_rows

ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]
TEXTS = ["Same.", "same", " \t\r\n\x0b\x0c", "", None, "\xa0", "Really?! \n"]


def generate_turns(seed, lengths):
    rng = random.Random(seed)
    for conv_id, length in zip([None, *range(len(lengths))], lengths):
        for position in range(length):
            text = (
                rng.choice(TEXTS)
                if rng.random() < 0.3
                else f"Turn {position}{rng.choice('..!?,')}"
            )
            row = (
                conv_id,
                rng.choice([position, position, position, position + 2, None]),
                rng.choice(ROLES),
                text,
            )
            yield from [row] * rng.choice([1] * 9 + [2])


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def assert_repairs(segments, rows):
    segments = materialize(segments)
    expected = reference_reports(rows)
    assert_df_rows(
        summarize_repairs(segments),
        [(conv_id, *report[:6]) for conv_id, report in expected.items()],
    )
    audits = collect_rows(segments.orderBy("segment").select("conv_id", "audit"))
    turns = collect_rows(
        explode_repaired_turns(segments)
        .orderBy("segment", "place")
        .select("conv_id", "role", "text")
    )
    for conv_id, (*_, audit, repaired) in expected.items():
        assert "".join(part for i, part in audits if i == conv_id) == audit
        assert [turn[1:] for turn in turns if turn[0] == conv_id] == repaired


STATES = strategies.integers(0, 2)
STEPS = strategies.lists(
    strategies.tuples(strategies.integers(0, 2), STATES, STATES), min_size=1, max_size=7
)


@given(strategies.lists(STEPS, min_size=1, max_size=4))
def test_shortest_path_matches_brute_force_including_ties(layer_specs):
    steps = [
        [Step(label, *step) for label, step in enumerate(layer)]
        for layer in layer_specs
    ]
    valid_paths = [
        path
        for path in itertools.product(*steps)
        if all(a.exit == b.entry for a, b in itertools.pairwise(path))
    ]
    layers, costs = list(map(Layer, steps)), {}
    for endpoints in itertools.product(range(3), repeat=2):
        paths = [
            list(path)
            for path in valid_paths
            if (path[0].entry, path[-1].exit) == endpoints
        ]
        cost, expected = min(
            ((sum(step.cost for step in path), path) for path in paths),
            default=(None, None),
        )
        assert find_shortest_path(layers, *endpoints) == expected
        costs |= {endpoints: cost} if paths else {}
    assert {
        (step.entry, step.exit): step.cost for step in collapse_layers(layers)
    } == costs


def test_short_conversation_repairs_match_reference(spark):
    rows = list(generate_turns(1, [1, 2, 3, 3, 4, 6, 9] * 30))
    assert_repairs(repair_conversations(table(spark, rows)), rows)


@pytest.mark.usefixtures("without_broadcast")
def test_segmentation_does_not_change_repairs(spark, monkeypatch):
    monkeypatch.setattr("namelink.operators.skew.ROWS_PER_SALT", 10)
    rows = [
        *generate_turns(2, [60, 2, 4, 5, 9, 16, 17, 33]),
        *[(99, 1, "user", "Again.")] * 30,
    ]
    assert_repairs(repair_conversations(table(spark, rows), segment_turns=4), rows)


def test_segments_conversations_by_byte_size(spark):
    rows = [*generate_turns(3, [25, 1, 2, 8]), (7, 0, "user", "Alone. " * 90)]
    rows += [
        (8, turn, ROLES[turn % 5], "Längé " * num_words + "end.")
        for turn, num_words in enumerate([1, 90, 90, 2, 3, 50])
    ]
    segments = materialize(repair_conversations(table(spark, rows), segment_bytes=60))
    assert_repairs(segments, rows)
    sizes_df = segments.filter("conv_id = 8").selectExpr(
        "segment", "n_segments", "length(replace(audit, 'I'))"
    )
    assert_df_rows(sizes_df, [(0, 4, 2), (1, 4, 1), (2, 4, 1), (3, 4, 2)])


def test_handles_custom_costs_long_texts_extreme_turn_numbers_and_extra_columns(spark):
    long_text = "word " * 200_000 + "."
    rows = [(1, -(2**63), "user", long_text), (1, 2**63 - 1, "user", "More?")]
    turns_df = table(spark, rows).selectExpr(
        "*", "1 AS segment", "2 AS seen", "3 AS count", "4 AS turns"
    )
    assert_df_rows(
        repair_conversations(turns_df).select("gaps", "illegal", "cost", "audit"),
        [(None, 1, 3, "KR")],
    )
    repaired_df = explode_repaired_turns(
        repair_conversations(turns_df, EditCosts(insert=1))
    ).select("place", "turn", "role", "text")
    assert_df_rows(
        repaired_df,
        [
            (0, *rows[0][1:]),
            (1, None, "assistant", ""),
            (2, *rows[1][1:]),
            (3, None, "assistant", ""),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_df_rows(summarize_repairs(repair_conversations(table(spark, []))), [])


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
