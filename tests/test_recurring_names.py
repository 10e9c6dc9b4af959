"""Names that recur across small blocks are compared per block instead of being shuffled once per signature key."""

import pytest

from namelink.jobs.staging import match_deliveries, match_pooled_deliveries
from namelink.operators import matching
from tests.support import assert_df_rows, make_deliveries_df

SUPPLIERS_CSV = "i,source,supplier_name\n1,cards,Plimko Printing\n2,cards,Plimko Printng\n3,cards,Zeta Taxi\n"


@pytest.fixture
def joins(monkeypatch):
    """Record the blocking columns of each similarity join run during matching."""
    block_columns = []
    original_join = matching.similar_pairs
    monkeypatch.setattr(
        matching,
        "similar_pairs",
        lambda *args: block_columns.append(list(args[2])) or original_join(*args),
    )
    return block_columns


def test_small_files_with_shared_names_are_blocked_by_file(spark, store, joins):
    deliveries_df = make_deliveries_df(
        spark, [(f"{file_id}.csv", SUPPLIERS_CSV) for file_id in range(4)]
    )
    pairs_df = match_deliveries(store, deliveries_df).select(
        "file_id", "source_id", "matched_id"
    )
    assert_df_rows(pairs_df, [(file_id, 1, 2) for file_id in range(4)])
    assert joins == [["file_id", "table_name"]]


def test_small_pools_with_shared_names_are_blocked_by_customer(spark, store, joins):
    deliveries_df = make_deliveries_df(
        spark, [(f"{file_id}.csv", SUPPLIERS_CSV) for file_id in range(4)]
    )
    multi_customer_df = deliveries_df.withColumn(
        "customer", deliveries_df.path.substr(1, 1)
    )
    pairs_df = match_pooled_deliveries(store, multi_customer_df).select(
        "customer", "source_i", "matched_i"
    )
    assert_df_rows(pairs_df, [(str(customer_id), "1", "2") for customer_id in range(4)])
    assert joins == [["customer"]]


@pytest.mark.parametrize(("blocks", "tile_size"), [(40, 10_000), (4, 2)])
def test_many_or_large_blocks_use_a_single_unblocked_join(
    spark, monkeypatch, joins, blocks, tile_size
):
    monkeypatch.setattr(matching, "MAX_TILE_SIZE", tile_size)
    names = ["plimko printing", "plimko printng", "zeta taxi"]
    names_df = spark.createDataFrame(
        [(block, name) for block in range(blocks) for name in names], ["block", "name"]
    )
    links_df = (
        matching.build_name_links(names_df, 85, ["block"])
        .filter("name_a < name_b")
        .select("block", "name_a", "name_b")
    )
    assert_df_rows(links_df, [(block, *names[:2]) for block in range(blocks)])
    assert joins == [[]]
