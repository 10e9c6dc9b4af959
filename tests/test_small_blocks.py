"""A block that fits in one tile is compared in a single task, so each name is shuffled once rather than per key."""

import pytest

from namelink.operators import candidates
from namelink.operators.similarity import similar_pairs
from namelink.session import materialize
from tests.brute_force import text
from tests.support import assert_df_rows
from tests.test_similarity import NAMES


@pytest.mark.parametrize("tile_size", [30, 10_000])
def test_small_blocks_match_brute_force_and_shuffle_one_row_per_name(
    spark, monkeypatch, tile_size
):
    monkeypatch.setattr(candidates, "MAX_TILE_SIZE", tile_size)
    shuffled_counts = []
    original = candidates.in_one_tile
    monkeypatch.setattr(
        candidates,
        "in_one_tile",
        lambda df: shuffled_counts.append(df.count()) or original(df),
    )
    names = sorted(set(NAMES))
    blocks = {None: names[:30], 1: names[20:45], 2: names[-70:]}
    rows = [
        (block, name) for block, block_names in blocks.items() for name in block_names
    ]
    expected_rows = [
        (block, a, b, score)
        for block, block_names in blocks.items()
        for a, matches in text.neighbours(block_names, 85).items()
        for b, score in matches.items()
        if a < b
    ]
    names_df = materialize(spark.createDataFrame(rows, "block int, name string"))
    assert_df_rows(similar_pairs(names_df, block_by=["block"]), expected_rows)
    assert expected_rows and sum(shuffled_counts) == sum(
        len(block_names)
        for block_names in blocks.values()
        if len(block_names) <= tile_size
    )
