"""Joins that stay parallel when join keys are skewed."""

import functools
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from namelink.functions.text import quoted
from namelink.session import estimated_bytes, shuffle_cleanup, materialize

# A key gets one salt per this many rows, capped at a few salts per shuffle partition.
ROWS_PER_SALT = 20_000
# The equivalent for fan-out joins, where each row may have a hundred or more matches.
ROWS_PER_FANNING_SALT = 1_000

# Only the hottest keys are collected, which bounds the list. Any other key has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_SALTS_PER_PARTITION = 4
# The Bloom filter has one 64-bit word per few keys, up to a fixed size. Beyond that, only false positives increase.
_KEYS_PER_WORD = 3
_MAX_BLOOM_WORDS = 1 << 21


def equi_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on equal keys, preserving the column order of ``rows``. With ``null_safe``, null keys match each other."""
    key_aliases = {key: f"_{key}_of_table" for key in on}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {quoted(alias)}"
        for key, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``table`` with few rows per key.

    If either side is under the session's broadcast threshold, no key can overload a task. Otherwise the
    rows of each hot key are distributed across several salts, and the matching ``table`` rows are replicated
    for each salt. Salting scans ``rows`` twice, so materialize them first if they are expensive to compute.
    Rows with the same key must differ in some column (one of ``salt_by``, if given) to get different salts.
    ``how`` is ``left`` or ``inner``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table) or fits_broadcast(rows):
        return equi_join(rows, table, keys, how, null_safe)
    hot_keys = _find_hot_keys(rows.groupBy(xxhash64(*keys)).count(), ROWS_PER_SALT)
    return _salted_join(rows, table, keys, how, null_safe, hot_keys, salt_by)


def fan_out(
    rows: DataFrame, table: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Run an inner :func:`skew_join` where each row may have many matches, using a much lower hot key threshold."""
    if fits_broadcast(table):
        return equi_join(rows, table, on, "inner", null_safe)
    rows = materialize(rows)
    hot_keys = _find_hot_keys(
        rows.groupBy(xxhash64(*on)).count(), ROWS_PER_FANNING_SALT
    )
    return _salted_join(rows, table, on, "inner", null_safe, hot_keys)


def skew_join_with_counts(
    rows: DataFrame, table: DataFrame, on: str, count_col: str
) -> DataFrame:
    """Run an inner :func:`skew_join` that scans ``rows`` once, using per-key counts from ``count_col`` of ``table``."""
    if fits_broadcast(table) or fits_broadcast(rows):
        return equi_join(rows, table, [on])
    hot_keys = _find_hot_keys(table.select(xxhash64(on), count_col), ROWS_PER_SALT)
    return _salted_join(rows, table, [on], "inner", False, hot_keys)


def build_bloom_filter(
    keys: DataFrame, num_keys: int
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a Bloom filter over ``keys`` and return a function that adds a boolean membership column without a shuffle.

    ``num_keys`` is the row count of ``keys``. There are no false negatives as long as the key columns have
    the same types, and the false positive rate is about 1 in 200.
    """
    key_hash = xxhash64(*keys.columns)
    num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bits = [
        call_function(
            "shiftleft", lit(1).cast("bigint"), _extract_bit_index(key_hash, pos)
        )
        for pos in (0, 6, 12)
    ]
    mask = functools.reduce(Column.bitwiseOR, bits)
    bloom_df = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    def with_might_contain(rows: DataFrame, flag_col: str) -> DataFrame:
        joined = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
        return joined.withColumn(
            flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        ).drop(*bloom_df.columns)

    return with_might_contain


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the session's auto-broadcast join threshold."""
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _extract_bit_index(key_hash: Column, offset: int) -> Column:
    return shiftright(key_hash, offset).bitwiseAND(63).cast("int")


def _find_hot_keys(key_counts: DataFrame, rows_per_salt: int) -> pa.Table:
    """Return the hottest key hashes and their salt counts, given the hash and row count of each key."""
    salt_counts = key_counts.toDF("_hot_key", "_salts").withColumn(
        "_salts", ceil(col("_salts") / rows_per_salt)
    )
    with shuffle_cleanup(key_counts.sparkSession):
        return (
            salt_counts.filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(_MAX_HOT_KEYS)
            .toArrow()
        )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    hot_keys: pa.Table,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    if not hot_keys.num_rows:
        return equi_join(rows, table, keys, how, null_safe)

    key_hash = xxhash64(*keys)
    hot_df = broadcast(rows.sparkSession.createDataFrame(hot_keys))
    max_salts = _SALTS_PER_PARTITION * rows.sparkSession._jconf.numShufflePartitions()
    num_salts = least(coalesce("_salts", lit(1)), lit(max_salts))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_df, key_hash == col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop(*hot_df.columns)
        )

    # Derive the salt from the row's content so that partitioning is deterministic across task retries.
    rows = with_salt(
        rows, pmod(xxhash64(*(salt_by or map(quoted, rows.columns))), num_salts)
    )
    table = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return equi_join(rows, table, [*keys, "_salt"], how, null_safe).drop("_salt")
