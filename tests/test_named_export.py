"""Tests for exporting all matches with their suggested names."""

from pathlib import Path
from namelink.operators.naming import (
    NAME_PAIR_KEY,
    attach_rule_suggestions,
    attach_suggestions,
    suggest_by_rule,
)
from tests.support import assert_df_rows, collect_rows


def test_equal_names_get_the_same_suggestion_without_the_join(spark):
    names = [None, "", " ", "acme", "acme inc"]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in names for b in names] * 2, NAME_PAIR_KEY
    )
    suggestions_df = suggest_by_rule(pairs_df.distinct(), pairs_df)
    conflicting_df = suggestions_df.filter("NOT source_string <=> matched_string")
    assert_df_rows(
        attach_rule_suggestions(pairs_df, conflicting_df),
        collect_rows(attach_suggestions(pairs_df, suggestions_df)),
    )
