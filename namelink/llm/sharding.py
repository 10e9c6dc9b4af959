"""Rendezvous hashing of records over weighted shards (Schindelhauer and Schomaker, SPAA 2005).

Each record goes to the shard with the highest score, derived from a hash of the record key and the
shard id. Scores are independent of other shards, so adding a shard only moves records into it, and
removing a shard only moves the records it held.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    ln,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zip_with,
)

from namelink.functions.text import quoted
from namelink.llm.documents import row_struct, unpack
from namelink.operators.ranking import with_row_index

_FRACTION_BITS = 52

Weights = Mapping[int, float]


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for ``num_shards`` shards, numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key_col: str, weights: Weights) -> Column:
    """Return the record's shard id. Each shard is chosen with probability proportional to its weight.

    The key is hashed as a string, so changing its integer type does not move records. All null keys map to
    the same shard. Ties go to the higher shard id.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("sharding needs at least one shard, and positive weights")

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(_key_as_string(key_col), shard), 64 - _FRACTION_BITS
        )
        uniform = (hash_bits + 0.5) / float(1 << _FRACTION_BITS)
        return struct((-weight / ln(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        zip_with(
            lit(list(weights)), lit(list(map(float, weights.values()))), score_shard
        )
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Weights, key_col: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, so the order is pseudorandom and stable when records are added or removed.
    Records with the same key share a shard and get adjacent slots, in arbitrary order. Numbering is
    distributed across tasks, even within a single shard or hot key.
    """
    sharded = records.select(
        row_struct(records),
        shard_for_key(key_col, weights).alias("shard"),
        _key_as_string(key_col).alias("key"),
        spark_partition_id().alias("origin"),
    )
    indexed = with_row_index(
        sharded, ["shard", xxhash64("key"), "key", "origin"], "position"
    )
    # One row per shard, so this is small enough to broadcast.
    shard_offsets = indexed.groupBy("shard").agg(F.min("position").alias("start"))
    slot = (col("position") - col("start")).alias("slot")
    return unpack(
        indexed.join(broadcast(shard_offsets), "shard"), struct("shard", slot)
    )


def plan_moves(
    records: DataFrame,
    old_weights: Weights,
    new_weights: Weights,
    key_col: str = "doc_id",
) -> DataFrame:
    """Return only the records that change shard under the new weights, with ``from_shard`` and ``to_shard``."""
    assigned = records.withColumns(
        {
            "from_shard": shard_for_key(key_col, old_weights),
            "to_shard": shard_for_key(key_col, new_weights),
        }
    )
    return assigned.filter(col("from_shard") != col("to_shard"))


def write_shards(
    records: DataFrame, weights: Weights, path: str, key_col: str = "doc_id"
) -> None:
    """Write the records and their slots to a new directory as Parquet, partitioned by ``shard``."""
    sharded = assign_shards(records, weights, key_col).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)


def _key_as_string(key_col: str) -> Column:
    return col(quoted(key_col)).cast("string")
