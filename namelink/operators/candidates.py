"""Generate candidate pairs of names for scoring.

Spark groups the names by join key, and :mod:`namelink.operators.tiling` bounds the number of rows per task.
Each task then filters the pairs in its groups using the names' sketches.
"""

import functools
import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    inline_outer,
    lit,
    pmod,
    xxhash64,
)

from namelink.functions.join_keys import exact_blocking_keys, value_blocking_keys
from namelink.functions.screening import Tile, iter_tile_buckets, split_tile_by_key
from namelink.functions.signatures import SignatureScheme
from namelink.functions.sketches import sketch_name
from namelink.operators.parcels import map_in_tasks
from namelink.operators.skew import fits_broadcast
from namelink.operators.tiling import TileSizes, in_one_tile, assign_tiles
from namelink.session import materialize, materialize_result, task_count

# Approximate limit on the names per side that a task compares within one group.
MAX_TILE_SIZE = 24_000
# Within a task, generating a longer signature takes about as long as testing this many pairs.
PAIRS_PER_SIGNATURE = 3
INDEX_COLUMNS = ("sketch", "join_keys")

# A hot key that cannot be extended is expensive even in a smaller join, so its tiles are capped at about the block
# size divided by this value.
_TILES_PER_BLOCK = 16
# If one side is this many times larger than the other, most of its keys will have no match.
_SIZE_IMBALANCE_RATIO = 8
_ROWS_PER_TASK = 300_000
# Testing about this many pairs costs a task as much as processing one extra row.
PAIRS_PER_ROW = 1_000
# Most two-character anchors are hot keys, which multiplies their row count. They are therefore joined in passes, each
# freeing its disk space before the next. Every pass recomputes the join keys, so the number of passes is kept low.
_SHORT_KEYS_PER_PASS = 12_000_000
_MOST_PASSES = 8


def name_id(block_by: Sequence[str] = ()) -> Column:
    """Return the hash that identifies a name in candidate pairs. A collision only adds extra pairs to score."""
    return xxhash64(*block_by, "name")


def with_index_columns(
    names: DataFrame, threshold: float, keys: Column | None = None
) -> DataFrame:
    """Add the ``sketch`` and ``join_keys`` columns if they are missing.

    Persist the result to avoid recomputing keys for names used in many joins at the same threshold.
    """
    if "sketch" not in names.columns:
        names = names.withColumn("sketch", sketch_name("name"))
    if "join_keys" not in names.columns:
        names = names.withColumn(
            "join_keys",
            exact_blocking_keys("name", threshold) if keys is None else keys,
        )
    return names


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame | None,
    threshold: float,
    block_by: Sequence[str] = (),
    keys: Column | None = None,
    key_threshold: float | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Return distinct ``id_a, id_b`` pairs that share a block and a key and have a ``bound`` of at least ``threshold``.

    If ``right`` is None, ``left`` is self-joined and ``id_a <= id_b``. Exact blocking keys are used by default;
    keys built for a higher ``key_threshold`` only guarantee recall for pairs that reach that threshold.
    The pairs for one ``id_a`` are spread across all partitions, or across at most ``slices`` partitions if given.
    """

    def screen_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        return tile.candidates(threshold)

    result_schema = "id_a {id}, id_b {id}, bound double"
    effective_threshold = max(threshold, key_threshold or threshold)
    is_exact = keys is None and effective_threshold == threshold
    pairs, num_tasks = _map_tiles(
        screen_tile,
        result_schema,
        left,
        right,
        effective_threshold,
        block_by,
        keys,
        is_exact and bool(block_by),
    )
    if right is None:
        pairs = pairs.selectExpr(
            "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "bound"
        )
    sliced = pairs.withColumn("slice", pmod("id_b", lit(slices))) if slices else pairs
    # Pairs are small but expensive to score, so Spark must not coalesce their partitions by size.
    repartitioned = sliced.repartition(num_tasks, "id_a", "slice" if slices else "id_b")
    return (
        repartitioned.groupBy(*repartitioned.drop("bound").columns)
        .agg(F.max("bound").alias("bound"))
        .drop("slice")
    )


def estimate_join_cost(names: DataFrame, threshold: float) -> Row:
    """Return the cost of a self-join: the ``signatures`` its tasks receive or generate, and their ``tested_pairs``."""

    def measure_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"tested_pairs": [tile.tested_pairs()], "signatures": [tile.signatures]}
        )

    tile_costs, _ = _map_tiles(
        measure_tile,
        "tested_pairs bigint, signatures bigint",
        names,
        None,
        threshold,
        (),
        None,
    )
    return tile_costs.groupBy().sum().toDF(*tile_costs.columns).fillna(0).first()


def _map_tiles(
    process_tile: Callable[[Tile], Iterator[pa.RecordBatch]],
    result_schema: str,
    left: DataFrame,
    right: DataFrame | None,
    threshold: float,
    block_by: Sequence[str],
    keys: Column | None,
    group_small_blocks: bool = False,
) -> tuple[DataFrame, int]:
    """Apply ``process_tile`` to each tile and return the output and the task count.

    Most groups are tiny, so one tile holds many. With ``group_small_blocks``, a block that fits in a tile forms a
    single group, so each of its names is shuffled once instead of once per key.
    In ``result_schema``, name id columns use the type placeholder ``{id}``.
    """
    if not 0 <= threshold <= 100:
        raise ValueError(f"the threshold must lie between 0 and 100, not {threshold}")
    spark = left.sparkSession
    self_join = right is None
    scheme = SignatureScheme(threshold)
    sides = [
        names.withColumn("is_right", lit(side > 0))
        for side, names in enumerate([left, right][: 2 - self_join])
    ]
    small_block_members, small_block_cost = None, 0
    if group_small_blocks and not any(
        column in names.columns for names in sides for column in INDEX_COLUMNS
    ):
        sides, small_block_members, small_block_cost = _split_off_small_blocks(
            sides, block_by
        )
    max_block_size, *key_counts = _estimate_sizes(sides, block_by)
    # A name is shuffled once per key and is much smaller than its sketch, so only precomputed sketches are shuffled.
    payload_column = (
        "sketch" if all("sketch" in names.columns for names in sides) else "name"
    )
    # An id is eight incompressible bytes. When it can be derived from the name alone, use the name in its place.
    use_name_as_id = payload_column == "name" and not block_by
    result_schema = result_schema.format(id="string" if use_name_as_id else "bigint")

    def explode_join_keys(names: DataFrame, key_count: int) -> DataFrame:
        if "join_keys" not in names.columns:
            names = names.repartition(
                task_count(spark, key_count, _ROWS_PER_TASK), *block_by, "name"
            )
        indexed = with_index_columns(names, threshold, keys).withColumn(
            "id", name_id(block_by)
        )
        block_hash = xxhash64(*block_by, lit(0)).alias("block")
        keyed = indexed.select(
            block_hash, "is_right", "id", payload_column, inline_outer("join_keys")
        ).dropna(subset="key")
        return keyed.withColumn("key", xxhash64("block", "key")).drop("block")

    members = _union_with_prefilter(
        list(map(explode_join_keys, sides, key_counts)), key_counts
    )
    pairs_per_signature = PAIRS_PER_SIGNATURE

    def process_task(members: pa.Table) -> Iterator[pa.RecordBatch]:
        for tile_a, tile_b, rows in iter_tile_buckets(members):
            for chunk in split_tile_by_key(rows):
                yield from process_tile(
                    Tile(
                        chunk,
                        scheme,
                        not self_join or tile_a != tile_b,
                        pairs_per_signature,
                    )
                )

    def run_tasks(members: DataFrame, key_count: int) -> tuple[DataFrame, int]:
        if max_block_size > MAX_TILE_SIZE:
            tile_sizes = TileSizes(
                MAX_TILE_SIZE,
                min(MAX_TILE_SIZE, max_block_size // _TILES_PER_BLOCK + 1),
            )
            tiled, num_copies = assign_tiles(members, scheme, self_join, tile_sizes)
        else:
            tiled, num_copies = in_one_tile(members), 0
        if small_block_members is not None:
            tiled = (
                in_one_tile(small_block_members).unionByName(tiled)
                if max_block_size
                else in_one_tile(small_block_members)
            )
        num_tasks = task_count(
            spark, key_count + num_copies + small_block_cost, _ROWS_PER_TASK
        )
        task_id = pmod(F.hash("key", "tile_a", "tile_b"), lit(num_tasks))
        task_input = tiled.drop("skipped", "spare", *["id"] * use_name_as_id)
        results = map_in_tasks(
            task_input,
            task_id,
            num_tasks,
            ["key", "tile_a", "tile_b", "window"],
            process_task,
            result_schema,
        )
        for column in [column for column, dtype in results.dtypes if dtype == "string"]:
            results = (
                results.withColumn("name", col(column))
                .withColumn(column, name_id(block_by))
                .drop("name")
            )
        return results, num_tasks

    num_passes = min(math.ceil(sum(key_counts) / _SHORT_KEYS_PER_PASS), _MOST_PASSES)
    if (
        num_passes < 2
        or scheme.anchor != 2
        or keys is not None
        or small_block_members is not None
    ):
        return run_tasks(members, sum(key_counts))

    def run_pass(pass_index: int) -> DataFrame:
        return run_tasks(
            members.filter(pmod("key", lit(num_passes)) == pass_index),
            sum(key_counts) // num_passes,
        )[0]

    pass_results = [
        materialize_result(spark, functools.partial(run_pass, pass_index))
        for pass_index in range(num_passes)
    ]
    return functools.reduce(DataFrame.union, pass_results), task_count(
        spark, sum(key_counts), _ROWS_PER_TASK
    )


def _split_off_small_blocks(
    sides: Sequence[DataFrame], block_by: Sequence[str]
) -> tuple[list[DataFrame], DataFrame, int]:
    """Return the sides without the blocks that fit in one tile, those blocks' members, and their cost in rows."""
    block_hash = xxhash64(*block_by, lit(0))
    names = functools.reduce(
        DataFrame.union, [side.select(*block_by, "name", "is_right") for side in sides]
    )
    block_sizes = materialize(
        names.groupBy(block_hash.alias("_block")).agg(count("*").alias("size"))
    )
    is_small = col("size") <= MAX_TILE_SIZE
    cost = (
        block_sizes.filter(is_small)
        .agg(F.sum(col("size") * (1 + col("size") / PAIRS_PER_ROW)))
        .first()[0]
    )
    large_blocks = materialize(block_sizes.filter(~is_small).select("_block"))
    join_condition = block_hash == col("_block")
    small_block_names = names.join(
        large_blocks, join_condition, "left_anti"
    ).withColumn("id", name_id(block_by))
    members = small_block_names.select(
        "is_right", "id", "name", inline(value_blocking_keys(array(block_hash)))
    )
    return (
        [side.join(large_blocks, join_condition, "left_semi") for side in sides],
        members,
        math.ceil(cost or 0),
    )


def _estimate_sizes(sides: Sequence[DataFrame], block_by: Sequence[str]) -> list[int]:
    """Return the size of the largest block and each side's key count, estimated at one key per character."""
    names = functools.reduce(
        DataFrame.union, [side.select(*block_by, "name", "is_right") for side in sides]
    )
    left_keys, right_keys = (
        expr(f"sum(IF({predicate}, length(name) + 1, 0))")
        for predicate in ("NOT is_right", "is_right")
    )
    block_stats = names.groupBy(*block_by).agg(
        count("*").alias("names"),
        left_keys.alias("on_left"),
        right_keys.alias("on_right"),
    )
    return [
        size or 0
        for size in block_stats.selectExpr(
            "max(names)", "sum(on_left)", "sum(on_right)"
        ).first()
    ]


def _union_with_prefilter(
    sides: Sequence[DataFrame], key_counts: Sequence[int]
) -> DataFrame:
    """Union the sides, first semi-joining a much larger side on the other's keys if those fit in a broadcast."""
    if len(sides) == 1 or max(key_counts) < _SIZE_IMBALANCE_RATIO * min(key_counts):
        return functools.reduce(DataFrame.union, sides)
    small, large = sides if key_counts[0] < key_counts[1] else reversed(sides)
    small_side_keys = materialize(small.select("key").distinct())
    return small.unionByName(
        large.join(small_side_keys, "key", "left_semi")
        if fits_broadcast(small_side_keys)
        else large
    )
