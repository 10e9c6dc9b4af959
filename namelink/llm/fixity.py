"""Audit web archive replicas with Merkle trees (Merkle, CRYPTO 1987).

The leaves of an archive's tree are its records. Each internal node covers a range of offsets and holds the
SHA-256 of its ordered children, with ranges widening up to the root. Trees are small, so each site can hash its
own replica and transfer only the tree. Matching roots prove that an archive is intact. If the roots differ, the
audit descends only into mismatched children until it reaches the damaged records.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from namelink.llm.warc import hash_records
from namelink.session import materialize

_DETAIL_COLUMNS = ("length", "record_id", "target_uri")


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree layout. Level 1 nodes span ``range_bytes``, and higher nodes below ``root_level`` group ``fan_out`` children."""

    range_bytes: int = 1 << 16
    fan_out: int = 32
    root_level: int = 4

    def parent(self, level: int) -> Column:
        """Return the parent id of a ``node`` at ``level``."""
        if level + 1 >= self.root_level:
            return lit(0).cast("long")
        return expr(f"node DIV {self.fan_out if level else self.range_bytes}")


def audit_archives(
    archives: DataFrame,
    replicas: Sequence[str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Audit rows of ``replica, archive, content``, returning one row per finding and one per ``intact`` archive.

    See :func:`locate_damage` for the finding types. Duplicate rows count once, and archives that are null or
    empty in every replica are omitted.
    """
    trees = build_merkle_trees(hash_records(archives), config)
    intact_df = (
        compare_roots(trees, replicas, config)
        .filter("intact")
        .select("archive", lit("intact").alias("finding"))
    )
    return locate_damage(trees, replicas, config).unionByName(
        intact_df, allowMissingColumns=True
    )


def build_merkle_trees(
    records: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Return all tree nodes as ``replica, archive, level, node, digest``. At level 0, ``node`` is the record's offset."""
    levels = [materialize(records.withColumnRenamed("offset", "node"))]
    for level in range(config.root_level):
        children = sort_array(collect_set(struct("node", "digest")))
        serialized = transform(
            children,
            lambda child: concat_ws(":", child["node"], F.hex(child["digest"])),
        )
        digest = unhex(sha2(concat_ws(",", lit(level), serialized), 256)).alias(
            "digest"
        )
        parents = (
            levels[-1]
            .groupBy("replica", "archive", config.parent(level).alias("parent"))
            .agg(digest)
        )
        levels.append(materialize(parents.withColumnRenamed("parent", "node")))
    level_dfs = [
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    ]
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs
    )


def compare_roots(
    trees: DataFrame,
    replicas: Sequence[str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Flag each archive as ``intact`` if it is present in all ``replicas`` with the same root digest."""
    return _check_replica_agreement(
        _filter_level(trees, config.root_level, replicas), replicas
    ).select("archive", "intact")


def locate_damage(
    trees: DataFrame,
    replicas: Sequence[str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return one ``finding`` per ``archive``, ``offset`` and ``replica`` that disagrees with the majority of ``replicas``.

    The record is ``altered``, ``missing`` or ``unexpected``. Its details come from the majority version, and
    ``repair_from`` names a replica in the majority. With no majority, as with two replicas, all are ``disputed``.

    Inserted or deleted bytes shift later records without changing them. Each run of shifted records is reported as
    one ``displaced`` finding, with its expected ``offset`` and ``length``, its ``n_records`` and their ``shift``.
    """
    nodes = _filter_level(trees, config.root_level, replicas)
    for level in reversed(range(config.root_level)):
        mismatched = (
            _check_replica_agreement(nodes, replicas)
            .filter(~col("intact"))
            .select("archive", col("node").alias("parent"))
        )
        children = _filter_level(trees, level, replicas).withColumn(
            "parent", config.parent(level)
        )
        nodes = children.join(
            materialize(mismatched), ["archive", "parent"], "left_semi"
        )
    return _classify_mismatches(
        materialize(_find_minority_records(nodes, sorted(set(replicas))))
    )


def _filter_level(trees: DataFrame, level: int, replicas: Sequence[str]) -> DataFrame:
    return trees.filter((col("level") == level) & col("replica").isin(*replicas))


def _check_replica_agreement(nodes: DataFrame, replicas: Sequence[str]) -> DataFrame:
    in_all_replicas = size(collect_set("replica")) == len(set(replicas))
    return nodes.groupBy("archive", "node").agg(
        (in_all_replicas & (F.min("digest") == F.max("digest"))).alias("intact")
    )


def _find_minority_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Take a majority vote at each offset and return a row per replica outside the majority. An absent record also votes."""
    copies = [
        F.min(when(col("replica") == name, struct("digest", *_DETAIL_COLUMNS)))
        for name in replicas
    ]
    copies_df = records.groupBy("archive", col("node").alias("offset")).agg(
        array(*copies).alias("copies")
    )

    def has_majority(copy: Column) -> Column:
        return 2 * size(F.filter("copies", lambda other: other.eqNullSafe(copy))) > len(
            replicas
        )

    votes_df = copies_df.withColumn(
        "winner",
        array_position(transform("copies", has_majority), True).cast("int") - 1,
    )
    actual = col("col")
    expected = get("copies", "winner")
    is_disputed = col("winner") < 0
    minority_df = votes_df.select("*", posexplode("copies")).filter(
        is_disputed | ~actual.eqNullSafe(expected)
    )
    replica_names = [
        get(lit(replicas), index_column) for index_column in ("pos", "winner")
    ]
    columns = "archive", "offset", "replica", "repair_from", "own", "right"
    return minority_df.select(
        "archive", "offset", *replica_names, actual, expected
    ).toDF(*columns)


def _classify_mismatches(mismatches: DataFrame) -> DataFrame:
    """Match expected and actual records by digest to find the displaced ones, then classify the remaining mismatches."""
    replica_keys = ["archive", "replica"]
    is_disputed = col("repair_from").isNull()

    def rank_records(side: str) -> DataFrame:
        # Damage shifts the records after it, so duplicate records are matched in descending offset order.
        rank = row_number().over(
            Window.partitionBy(*replica_keys, "digest").orderBy(desc("offset"))
        )
        present_df = mismatches.filter(~is_disputed).dropna(subset=side)
        return present_df.select(
            *replica_keys, "offset", "repair_from", f"{side}.*"
        ).withColumn("turn", rank)

    actual_df = rank_records("own").select(
        *replica_keys, "digest", "turn", col("offset").alias("found_at")
    )
    displaced_df = materialize(
        rank_records("right").join(actual_df, [*replica_keys, "digest", "turn"])
    )
    remaining_df = mismatches
    for side, offset_column in (("right", "offset"), ("own", "found_at")):
        joined_df = remaining_df.join(
            displaced_df.select(
                *replica_keys, col(offset_column).alias("offset"), "turn"
            ),
            [*replica_keys, "offset"],
            "left",
        )
        remaining_df = joined_df.withColumn(
            side, when(col("turn").isNull(), col(side))
        ).drop("turn")

    actual, expected = col("own"), col("right")
    finding = (
        when(is_disputed, "disputed")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
    )
    details = [coalesce(expected, actual)[name].alias(name) for name in _DETAIL_COLUMNS]
    damaged_df = remaining_df.filter(
        is_disputed | coalesce(expected, actual).isNotNull()
    ).select(
        "archive",
        finding.otherwise("altered").alias("finding"),
        "replica",
        "offset",
        *details,
        "repair_from",
    )
    return damaged_df.withColumn("n_records", lit(1)).unionByName(
        _group_displaced_runs(displaced_df), allowMissingColumns=True
    )


def _group_displaced_runs(displaced_df: DataFrame) -> DataFrame:
    """Merge adjacent displaced records into runs. Offset minus the total length of preceding records is constant in a run."""
    group_keys = ["archive", "replica", "shift"]
    run_id = (
        col("offset")
        + col("length")
        - F.sum("length").over(Window.partitionBy(*group_keys).orderBy("offset"))
    )
    runs_df = displaced_df.withColumn(
        "shift", col("found_at") - col("offset")
    ).withColumn("run", run_id)
    first_values = [
        min_by(name, "offset").alias(name)
        for name in ("offset", "record_id", "target_uri", "repair_from")
    ]
    totals = F.sum("length").alias("length"), count("*").alias("n_records")
    return (
        runs_df.groupBy(*group_keys, "run")
        .agg(*first_values, *totals)
        .drop("run")
        .withColumn("finding", lit("displaced"))
    )
