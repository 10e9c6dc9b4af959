"""Tests for duplicate spend lines: all-pairs comparison, time window boundaries and recurring fees."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from namelink.operators.double_entries import find_duplicate_entries
from namelink.session import scratch_path, temporary_tables
from tests.brute_force.queries import repeats_among
from tests.support import assert_df_rows

RECORDS_SCHEMA = "i bigint, supplier_name string, spend string, loaded_at timestamp"
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    "listed_lines", [0, 20, 400], ids=["all crowded", "some crowded", "none crowded"]
)
def test_duplicates_match_all_pairs_reference(spark, monkeypatch, listed_lines):
    monkeypatch.setattr("namelink.operators.double_entries.LISTED_LINES", listed_lines)
    monkeypatch.setattr("namelink.operators.skew.ROWS_PER_SALT", 20)
    rng = random.Random(5)
    names = [
        "plimko printing",
        "plimko printng",
        "printing plimko",
        "plimko",
        "vandor freight",
    ]
    rows = [
        (
            i,
            rng.choice(names),
            rng.choice(["$8.00", "8", "($8.00)"]),
            START_TIME + timedelta(hours=rng.randrange(90)),
        )
        for i in rng.sample(range(-500, 500), 400)
    ]
    lines = [
        SimpleNamespace(i=i, name=name, spend=spend, loaded_at=loaded_at)
        for i, name, spend, loaded_at in rows
    ]
    duplicates_df = find_duplicate_entries(
        spark.createDataFrame(rows, RECORDS_SCHEMA), 90, timedelta(hours=30)
    )
    assert_df_rows(duplicates_df, repeats_among(lines, 90, timedelta(hours=30)))


def test_time_window_is_inclusive_and_invalid_lines_are_ignored(spark):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    rows = [
        (1, "kap", "5", START_TIME),
        (2, "kap", "$5.00", START_TIME - week),
        (3, "kap", "5", START_TIME + week + microsecond),
    ]
    invalid_rows = [
        ("kap", "0", START_TIME),
        ("kap", "N/A", START_TIME),
        ("kap", "5", None),
        (None, "5", START_TIME),
    ]
    rows += [(i, *row) for i, row in enumerate(invalid_rows * 2, 4)]
    assert_df_rows(
        find_duplicate_entries(spark.createDataFrame(rows, RECORDS_SCHEMA)),
        [(2, "kap", Decimal(5), 1, "kap", 100.0, 1)],
    )


def test_counts_recurring_fee_without_pairwise_join(spark):
    fee_exprs = [
        "id AS i",
        "'kap' AS supplier_name",
        "'9.99' AS spend",
        "timestamp_seconds(id % 7) AS loaded_at",
    ]
    duplicates_df = find_duplicate_entries(
        spark.range(60_000).selectExpr(*fee_exprs)
    ).select("i", "original_id", "earlier_lines")
    assert_df_rows(duplicates_df, [(i, 0, i) for i in range(1, 60_000)])


def test_cleans_up_intermediate_scratch_tables(spark):
    def list_scratch_tables():
        return set(Path(scratch_path(spark, "table")).parent.glob("table-*"))

    initial_tables = list_scratch_tables()
    with temporary_tables(spark):
        duplicates_df = find_duplicate_entries(
            spark.createDataFrame(
                [(i, "kap", "5", START_TIME) for i in range(3)], RECORDS_SCHEMA
            )
        )
        assert (
            len(list_scratch_tables() - initial_tables) == 1
            and duplicates_df.count() == 2
        )
    assert list_scratch_tables() == initial_tables


def test_rejects_negative_span(spark):
    with pytest.raises(ValueError, match="negative"):
        find_duplicate_entries(
            spark.createDataFrame([], RECORDS_SCHEMA), span=timedelta(hours=-1)
        )
