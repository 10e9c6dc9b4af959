"""Schema and transformations for the results table, which has one row per pair of records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    size,
    when,
    xxhash64,
)

from namelink.session import task_count

PAIR_KEY = ["source_id", "matched_id"]
RESULT_TYPES = {
    "source_id": "bigint",
    "matched_id": "bigint",
    "source_string": "string",
    "matched_string": "string",
    "similarity_score": "double",
    "source": "string",
    "validation_status": "string",
}
RESULT_COLUMNS = list(RESULT_TYPES)

# Each record appears once per match in which it is the source, or once with nulls if there is none.
REVIEW_VIEW = """
SELECT records.*, pairs.matched_string, pairs.similarity_score, pairs.validation_status
FROM records LEFT JOIN pairs ON pairs.source_id = records.i"""

_LISTED_PAIRS_PER_TASK = 2_000_000


def ensure_result_columns(results: DataFrame) -> DataFrame:
    """Add any result columns missing from an older schema as typed nulls."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in RESULT_TYPES.items()
        if name not in results.columns
    }
    return results.withColumns(missing) if missing else results


def with_match_id(
    matches: DataFrame, key: Sequence[str] = tuple(PAIR_KEY)
) -> DataFrame:
    """Add a surrogate ``id``, computed as a hash of the pair key so that it is stable across runs."""
    return matches.select(
        xxhash64(*key).alias("id"), *[name for name in matches.columns if name != "id"]
    )


def with_verdicts(
    results: DataFrame, verdicts: DataFrame, key: Sequence[str] = tuple(PAIR_KEY)
) -> DataFrame:
    """Update ``validation_status`` for each pair that has a verdict. Verdicts for unknown pairs are ignored."""
    joined = results.join(
        verdicts.select(*key, col("validation_status").alias("_verdict")),
        list(key),
        "left",
    )
    return joined.withColumn(
        "validation_status", coalesce("_verdict", "validation_status")
    ).select(*results.columns)


def flag_listed_pairs(
    results: DataFrame, listed: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each pair is in ``listed``, with left join semantics.

    ``listed`` should have few pairs per ``source_id``, as they are collected into one array per record.
    This avoids sorting the results and keeps similar adjacent rows together in the shuffle.
    """
    tasks = task_count(listed.sparkSession, listed.count(), _LISTED_PAIRS_PER_TASK)
    lists = (
        listed.repartition(tasks, "source_id")
        .groupBy("source_id")
        .agg(collect_list("matched_id").alias("_ids"))
    )
    lists = lists.withColumn("_repeats", size(array_distinct("_ids")) < size("_ids"))
    joined = results.repartition(tasks, "source_id").join(
        lists.hint("shuffle_hash"), "source_id", "left"
    )
    occurrences = size("_ids") - size(array_remove("_ids", col("matched_id")))
    count = when(col("_repeats"), occurrences).otherwise(
        array_contains("_ids", col("matched_id")).cast("int")
    )
    other_cols = [name for name in results.columns if name not in PAIR_KEY]
    flagged = joined.select(
        *PAIR_KEY,
        *other_cols,
        explode_outer(array_repeat(lit(True), count)).alias(flag_col),
    )
    return flagged.fillna({flag_col: False})


def flag_matched(records: DataFrame, results: DataFrame) -> DataFrame:
    """Set ``matched`` for records on either side of a pair. Other records keep their existing flag."""
    paired = (
        results.select(explode(array(*PAIR_KEY)).alias("i"))
        .distinct()
        .withColumn("_paired", lit(True))
    )
    return (
        records.join(paired, "i", "left")
        .withColumn("matched", coalesce("_paired", "matched"))
        .drop("_paired")
    )
