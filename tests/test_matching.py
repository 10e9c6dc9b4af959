import re

import pytest
from namelink.operators.matching import find_nearest_names, match_records
from namelink.operators.progress import fetch_batch
from namelink.operators.records import map_columns
from namelink.sources.tables import read_table
from tests.brute_force import text
from tests.support import assert_df_rows


def make_records_df(spark, names, first_id=0):
    rows = [(i, "cards", name) for i, name in enumerate(names, first_id)]
    return spark.createDataFrame(rows, "i bigint, source string, supplier_name string")


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "supplier_records")


@pytest.mark.parametrize(("threshold", "limit"), [(85, None), (72, 3)])
def test_match_records_with_custom_threshold_and_limit(
    records, expected, threshold, limit
):
    expected_rows = text.match(
        [(row.i, row.name, row.source) for row in expected.records],
        expected.near,
        threshold,
        limit,
    )
    assert_df_rows(match_records(records, threshold, limit), expected_rows)


def test_match_records_supports_string_ids(spark):
    input_df = spark.createDataFrame(
        [("b", "x", "Plimko"), ("a", "y", "plimko")], ["Payee No.", "Unit", "Name"]
    )
    actual_df = match_records(map_columns(input_df, "Payee No.", "Unit", "Name"))
    assert_df_rows(actual_df, [("a", "b", "plimko", "plimko", 100.0, "y", "pending")])


@pytest.mark.parametrize(
    "choices",
    [("no", "unit", "absent"), ("no", "source", "source"), ("no", "unit", "name")],
)
def test_map_columns_rejects_missing_and_colliding_columns(spark, choices):
    with pytest.raises(ValueError):
        map_columns(
            spark.createDataFrame(
                [], "no int, unit string, name string, source string"
            ),
            *choices,
        )


@pytest.mark.parametrize(("k", "threshold"), [(2, 0), (5, 90)])
def test_find_nearest_names_returns_top_k_neighbors_or_nulls(spark, k, threshold):
    names = ["plimko", "plimko co", "plimkoo", "plimka", "drevni", "x"]
    expected_rows = []
    for name in names:
        ranked = sorted(
            (-text.score(name, other), other) for other in names if other != name
        )[:k]
        neighbors = [
            (name, other, -neg_score, rank)
            for rank, (neg_score, other) in enumerate(ranked, 1)
            if -neg_score >= threshold
        ]
        expected_rows += neighbors or [(name, None, None, None)]
    assert_df_rows(
        find_nearest_names(
            spark.createDataFrame(zip(names), "name string"), k, threshold
        ),
        expected_rows,
    )


@pytest.mark.parametrize(
    ("cursor", "size"), [(None, 1), (None, 777), (2**62 + 29_990, 100)]
)
def test_fetch_batch_is_exact_for_ids_beyond_float_precision(spark, cursor, size):
    ids = range(2**62, 2**62 + 30_000)
    batch_df = fetch_batch(
        spark.range(ids.start, ids.stop).toDF("i").repartition(5), cursor, size
    )
    assert_df_rows(
        batch_df, zip([i for i in ids if cursor is None or i > cursor], range(size))
    )
