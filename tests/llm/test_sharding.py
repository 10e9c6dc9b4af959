import math
from collections import Counter

import pytest
import xxhash

from namelink.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    plan_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_df_rows, collect_rows

NUM_RECORDS = 20_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_RECORDS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    weights = {3: 1, 7: 2.5, 40: 0.5}
    counts = dict(
        collect_rows(records.groupBy(shard_for_key("doc_id", weights)).count())
    )
    assert counts == pytest.approx(
        {shard: NUM_RECORDS * weight / 4 for shard, weight in weights.items()}, rel=0.06
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(records):
    moves = collect_rows(
        plan_moves(records, equal_shard_weights(16), equal_shard_weights(17))
    )
    assert {to_shard for *_, to_shard in moves} == {16}
    assert len(moves) == pytest.approx(NUM_RECORDS / 17, rel=0.1)


def test_shrinking_or_removing_shard_moves_only_its_records(records):
    for new_weights in ({0: 1, 1: 0.5, 2: 1}, {0: 1, 2: 1}):
        assert {
            from_shard
            for _, from_shard, _ in collect_rows(
                plan_moves(records, equal_shard_weights(3), new_weights)
            )
        } == {1}


def test_assignment_is_independent_of_partitioning_and_integer_type(records):
    repartitioned_df = records.repartition(5).selectExpr("CAST(doc_id AS int)")
    assert_df_rows(
        assign_shards(repartitioned_df, equal_shard_weights(4)),
        collect_rows(assign_shards(records, equal_shard_weights(4))),
    )


def test_slots_are_contiguous_with_hot_and_null_keys(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *[(7, "hot")] * 500, *[(i, "x") for i in range(500)]]
    write_shards(
        make_documents_df(spark, rows), equal_shard_weights(5), str(tmp_path / "shards")
    )
    written = collect_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(
            "doc_id", "text", "shard", "slot"
        )
    )
    assert Counter(row[:2] for row in written) == Counter(rows)
    assert len({(doc_id, shard) for doc_id, _, shard, _ in written}) == len(
        {doc_id for doc_id, _ in rows}
    )
    sizes = Counter(shard for *_, shard, _ in written)
    assert sorted(row[2:] for row in written) == [
        (shard, slot) for shard in range(5) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("nan")}])
def test_weights_must_be_positive(weights):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("doc_id", weights)


def test_assignment_matches_reference_rendezvous_hashing(spark):
    weights = {3: 1, 7: 2.5, 40: 0.5}

    def rendezvous_score(doc_id, shard):
        hash_value = xxhash.xxh64_intdigest(
            shard.to_bytes(4, "little"), xxhash.xxh64_intdigest(b"%d" % doc_id, 42)
        )
        return -weights[shard] / math.log(((hash_value >> 12) + 0.5) / 2**52)

    expected = [
        (doc_id, max(weights, key=lambda shard: rendezvous_score(doc_id, shard)))
        for doc_id in range(-50, 500)
    ]
    assert_df_rows(
        spark.range(-50, 500).select("id", shard_for_key("id", weights)), expected
    )
