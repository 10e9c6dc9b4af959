"""Compare deterministic queries with their brute-force and SQL reference implementations on edge-case data."""

from importlib.resources import files
from pathlib import Path

import duckdb
import pytest

from namelink.plans.catalog import all_queries
from namelink.plans.sql import load_sql
from tests.brute_force.queries import ReferenceQueries
from tests.support import assert_df_rows

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if hasattr(ReferenceQueries, name)
}
SQL_QUERY_NAMES = sorted(
    entry.name[:-4]
    for entry in files("namelink.plans.sql").iterdir()
    if entry.name.endswith(".sql")
)


def run_duckdb_query(data_dir, name):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(load_sql(name)).fetchall()


def test_every_sql_definition_has_a_reference_query():
    assert set(SQL_QUERY_NAMES) <= set(QUERIES)


@pytest.mark.parametrize("name", ["normalize_names", "weighted_scores"])
def test_query_matches_sql_on_generated_data(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_df_rows(QUERIES[name](spark, data_dir), run_duckdb_query(data_dir, name))


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("name", ["validate_staged_ids"])
def test_query_result_is_unchanged_when_every_join_is_salted(
    spark, awkward_dir, expected, monkeypatch, name
):
    monkeypatch.setattr("namelink.operators.skew.ROWS_PER_SALT", 2)
    monkeypatch.setattr("namelink.operators.skew.ROWS_PER_FANNING_SALT", 2)
    assert_df_rows(QUERIES[name](spark, awkward_dir), getattr(expected, name)())
