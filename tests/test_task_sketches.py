"""Join tasks compute sketches from the names after the shuffle."""

from namelink.functions import sketches
from namelink.operators import candidates
from namelink.operators.similarity import similar_pairs
from tests.test_similarity import NAMES, make_names_df


def test_sketches_are_not_shuffled_with_keys(spark, monkeypatch):
    shuffled_columns = []
    original = candidates.in_one_tile
    monkeypatch.setattr(
        candidates,
        "in_one_tile",
        lambda df: shuffled_columns.extend(df.columns) or original(df),
    )
    assert (
        similar_pairs(
            make_names_df(spark, ["plimko printing", "plimko printng"])
        ).count()
        == 1
    )
    assert "key" in shuffled_columns and "sketch" not in shuffled_columns


def test_compute_sketches_matches_column_expression(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_CHARACTERS_PER_STEP", 100)
    names_df = make_names_df(spark, [*NAMES, *NAMES[:9], "", "  ", "a  a b ", "𠂔𠈆 é"])
    table = names_df.withColumn("sketch", sketches.sketch_name("name")).toArrow()
    assert (
        sketches.compute_sketches(table["name"]).to_pylist()
        == table["sketch"].to_pylist()
    )
