"""Split skewed join keys into tiles, so that every candidate pair is compared in a task of bounded size.

A *member* is one signature of a name, with the ``name`` or its ``sketch``, its ``id`` and an ``is_right`` flag. The
members of a hot key are split into tiles, and each is replicated to every ``tile_a, tile_b`` pair containing its tile.
Replication is quadratic in the member count, so a hot key is first replaced by longer keys while that reduces it.

Many pairs under a key can be pruned: those where both members have the key's *main* lead-in, usually because the key
falls in a common word that they share, and those that exceed the skip budget. Members with the same main lead-in
status and skip count form a *stratum*, which is tiled separately.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    ifnull,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
)

from namelink.functions.memory import returning_memory
from namelink.functions.runs import slices_by_size
from namelink.functions.signatures import SIGNATURE_SCHEMA, SignatureScheme
from namelink.session import materialize

_SIGNATURES_PER_BATCH = 50_000
# Number of low bits of a tile ID that store its stratum.
_STRATUM_BITS = 8


class TileSizes(NamedTuple):
    """Members per tile for keys that tasks can extend further, and for keys whose pairs are all compared."""

    growing: int
    final: int


def in_one_tile(members: DataFrame) -> DataFrame:
    """Assign all members to a single tile. Use this when there are no hot keys."""
    return members.selectExpr("*", "0L AS tile_a", "0L AS tile_b")


def assign_tiles(
    members: DataFrame, scheme: SignatureScheme, self_join: bool, sizes: TileSizes
) -> tuple[DataFrame, int]:
    """Return the members, or their extended signatures, with tiles assigned, and an estimate of the rows added."""
    tiled_dfs, added_rows = [], 0
    members = members.withColumn("parent", lit(0))
    keys, strata = _find_hot_keys(members, self_join, sizes)
    while not (extendable_keys := _select_extendable_keys(strata)).isEmpty():
        # Materialize the members rather than their extended signatures, which are several times as many. This also
        # keeps the upstream Python step out of the extension tasks, which would otherwise need two workers each.
        extendable_members = materialize(
            members.join(extendable_keys, "key", "left_semi")
        )
        extended_members = _lengthen(extendable_members, scheme)
        extended_keys, extended_strata = _find_hot_keys(
            extended_members, self_join, sizes
        )
        # Longer windows do not separate names that continue identically. Word keys are always replaced, because
        # their windows can be extended in turn.
        replica_counts = extended_strata.groupBy(col("parent").alias("key")).agg(
            F.sum("copies").alias("after")
        )
        keys_to_replace = extendable_keys.join(replica_counts, "key", "left").filter(
            "is_word OR ways + ifnull(after, 0) < copies"
        )
        replaced_keys = materialize(keys_to_replace.select("key"))

        strata = strata.join(replaced_keys, "key", "left_anti")
        tiled_dfs.append(
            _replicate_to_tiles(
                members.join(replaced_keys, "key", "left_anti"), keys, strata, self_join
            )
        )
        added_rows += (
            _count_replicas(strata) + extendable_members.agg(F.sum("ways")).first()[0]
        )
        replacements = [
            df.join(replaced_keys.toDF("parent"), "parent", "left_semi")
            for df in (extended_members, extended_strata)
        ]
        (members, strata), keys = replacements, extended_keys
    tiled_dfs.append(_replicate_to_tiles(members, keys, strata, self_join))
    return functools.reduce(DataFrame.unionByName, tiled_dfs).drop(
        "parent"
    ), added_rows + _count_replicas(strata)


def _find_hot_keys(
    members: DataFrame, self_join: bool, sizes: TileSizes
) -> tuple[DataFrame, DataFrame]:
    """Return the hot keys with their main lead-ins, and their strata that have ``partners`` to be compared with."""
    is_extendable = bool_or((col("ways") > 0) | col("window").isNotNull()).alias(
        "grows"
    )
    lead_in_counts = members.groupBy("key", "lead_in").agg(
        count("*").alias("size"), is_extendable
    )
    main_lead_in = max_by(
        "lead_in", when(col("lead_in").isNotNull(), struct("size", "lead_in"))
    ).alias("main_lead_in")
    tile_size = (
        when(bool_or("grows"), sizes.growing).otherwise(sizes.final).alias("tile_size")
    )
    keys = lead_in_counts.groupBy("key").agg(
        F.sum("size").alias("size"), main_lead_in, tile_size
    )
    keys = materialize(
        keys.filter(col("size") > col("tile_size") * (2 - self_join)).drop("size")
    )
    if keys.isEmpty():
        members = members.limit(0)

    strata = (
        members.join(keys, "key")
        .groupBy("key", "is_right", _stratum(), "skipped", "spare")
        .agg(
            count("*").alias("size"),
            ceil(count("*") / F.max("tile_size")).alias("tiles"),
            F.sum("ways").alias("ways"),
            bool_or(col("window").isNull()).alias("is_word"),
            F.max("parent").alias("parent"),
        )
    )
    # The collected list stays small: a key has at most two strata per join side and skip count.
    strata_by_key = strata.groupBy("key").agg(
        collect_list(struct(*strata.columns[1:])).alias("partners")
    )

    def is_partner(other: Column) -> Column:
        both_main = other.stratum.bitwiseAND(col("stratum")) % 2 == 1
        is_opposite = lit(self_join) | (other.is_right != col("is_right"))
        return is_opposite & ~both_main & (other.skipped <= col("spare"))

    paired_strata = strata_by_key.select("*", inline("partners")).withColumn(
        "partners", F.filter("partners", is_partner)
    )
    replica_count = col("size") * aggregate(
        "partners.tiles", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return keys, materialize(
        paired_strata.withColumn("copies", replica_count).filter("copies > 0")
    )


def _select_extendable_keys(strata: DataFrame) -> DataFrame:
    """Return the extendable keys for which extension would produce fewer rows than tile replication."""
    totals = (
        F.sum("copies").alias("copies"),
        F.sum("ways").alias("ways"),
        bool_or("is_word").alias("is_word"),
    )
    return strata.groupBy("key").agg(*totals).filter("0 < ways AND ways < copies")


def _count_replicas(strata: DataFrame) -> int:
    return strata.agg(F.sum("copies")).first()[0] or 0


def _lengthen(members: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return the extended signatures of the members, each with its original key in ``parent``."""
    passthrough_columns = members.drop(*SIGNATURE_SCHEMA.names, "parent").columns
    members = members.select(
        *SIGNATURE_SCHEMA.names, *passthrough_columns, col("key").alias("parent")
    )

    def extend_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for batch in batches:
                for row_slice in slices_by_size(
                    batch["ways"].to_numpy(), _SIGNATURES_PER_BATCH
                ):
                    chunk = pa.table(batch[row_slice])
                    extended = scheme.longer(chunk)
                    passthrough = chunk.drop_columns(SIGNATURE_SCHEMA.names).take(
                        extended["owner"]
                    )
                    yield from pa.table(
                        extended.columns[1:] + passthrough.columns, chunk.column_names
                    ).to_batches()

    return members.mapInArrow(extend_signatures, members.schema.toNullable())


def _replicate_to_tiles(
    members: DataFrame, keys: DataFrame, strata: DataFrame, self_join: bool
) -> DataFrame:
    def encode_tile_id(tile_index: Column, stratum: Column) -> Column:
        return ifnull(shiftleft(tile_index, _STRATUM_BITS) + stratum, lit(0))

    join_keys = ["key", "is_right", "stratum"]
    stratified = members.join(keys, "key", "left").select("*", _stratum())
    replicas = (
        stratified.join(
            strata.select(*join_keys, "tiles", "partners"), join_keys, "left"
        )
        .filter("tile_size IS NULL OR tiles IS NOT NULL")
        .withColumn("partner", explode_outer("partners"))
        .withColumn("number", explode_outer(sequence(lit(0), col("partner.tiles") - 1)))
        .withColumn("own", encode_tile_id(pmod("id", "tiles"), col("stratum")))
        .withColumn("other", encode_tile_id(col("number"), col("partner.stratum")))
    )
    if self_join:
        replicas = replicas.withColumn("is_right", col("own") > col("other"))
    tile_pair_exprs = [
        "IF(is_right, other, own) AS tile_a",
        "IF(is_right, own, other) AS tile_b",
    ]
    return replicas.selectExpr(*members.columns, *tile_pair_exprs)


def _stratum() -> Column:
    return expr("2 * skipped + IF(lead_in = main_lead_in, 1, 0)").alias("stratum")
