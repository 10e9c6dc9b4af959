"""Tests for flagging the pairs from the latest run without sorting all pairs."""

from namelink.operators.results import PAIR_KEY, flag_listed_pairs
from tests.support import assert_df_rows, collect_rows


def test_flag_listed_pairs_matches_left_join(spark):
    pairs = [(1, 2), (1, 3), (1, None), (None, 2), (4, 5), (4, 6), (4, None), (7, 8)]
    results_df = spark.createDataFrame(pairs, PAIR_KEY).selectExpr(
        "'pending' AS status", "*"
    )
    listed_df = spark.createDataFrame(
        [(1, 2), (1, None), (None, 2), (4, 5), (4, 5), (9, 8)], PAIR_KEY
    )
    expected_df = results_df.join(
        listed_df.selectExpr("*", "true AS found"), PAIR_KEY, "left"
    ).fillna({"found": False})
    assert_df_rows(
        flag_listed_pairs(results_df, listed_df, "found"), collect_rows(expected_df)
    )
