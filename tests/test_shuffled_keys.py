"""Similarity join keys are shuffled without ids, which can be recomputed from the names."""

import pytest

from namelink.operators import candidates
from namelink.operators.similarity import similar_pairs
from tests.brute_force import text
from tests.support import assert_df_rows
from tests.test_similarity import NAMES, make_names_df


@pytest.mark.parametrize("tile_size", [20, 10_000])
def test_shuffle_omits_ids_without_losing_pairs(spark, monkeypatch, tile_size):
    names, shuffled_dfs = NAMES[::4], []
    names_df = make_names_df(spark, names)
    original_repartition = type(names_df).repartitionById
    monkeypatch.setattr(
        type(names_df),
        "repartitionById",
        lambda df, *args: shuffled_dfs.append(df) or original_repartition(df, *args),
    )
    monkeypatch.setattr(candidates, "MAX_TILE_SIZE", tile_size)
    expected_rows = [
        (a, b, score)
        for a, matches in text.neighbours(names, 85).items()
        for b, score in matches.items()
        if a < b
    ]
    assert_df_rows(similar_pairs(names_df), expected_rows)
    assert expected_rows and [
        ("name" in df.columns, "id" in df.columns) for df in shuffled_dfs
    ] == [(True, False)]
