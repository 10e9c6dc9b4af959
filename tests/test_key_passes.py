"""A low-threshold join processes its keys in multiple passes without losing pairs."""

from itertools import product

from namelink.operators import candidates
from namelink.operators.similarity import filter_by_similarity, similarity_join
from namelink.session import materialize
from tests.support import assert_df_rows, collect_rows


def test_multi_pass_join_finds_all_pairs(spark, monkeypatch):
    names = [
        (f"{a}{b}ko {trade}",)
        for a, b in product("abcd", repeat=2)
        for trade in ("printing", "print", "taxi")
    ]
    left_df, right_df = (
        materialize(spark.createDataFrame(side, ["name"]))
        for side in (names, names[::2])
    )
    passes = []
    original_materialize = candidates.materialize_result
    monkeypatch.setattr(
        candidates,
        "materialize_result",
        lambda *args: passes.append(args) or original_materialize(*args),
    )
    monkeypatch.setattr(candidates, "_SHORT_KEYS_PER_PASS", 1)
    monkeypatch.setattr(candidates, "_MOST_PASSES", 2)
    monkeypatch.setattr(candidates, "MAX_TILE_SIZE", 20)
    actual_df = similarity_join(left_df, right_df, 80).select(
        "name_a", "name_b", "score"
    )
    assert len(passes) == 2
    assert_df_rows(
        actual_df,
        collect_rows(
            filter_by_similarity(
                left_df.toDF("name_a").crossJoin(right_df.toDF("name_b")), 80
            )
        ),
    )
