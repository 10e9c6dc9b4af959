"""Supplier records: standard columns, working names and name corrections.

A record has a unique id ``i``, a ``source`` and a raw ``supplier_name``. Its *working name* is the
stored ``normalized_name`` if present, otherwise the normalized raw name. A record with no stored name
whose raw name is empty after normalization is *unnamed*, and never matches another record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from namelink.functions.text import (
    normalize_name,
    normalize_or_null,
    is_nonempty_after_cleaning,
)
from namelink.functions.values import id_problem, parse_id
from namelink.operators.skew import skew_join
from namelink.session import materialize, repartition_if_small

ROLE_COLUMNS = ("i", "source", "supplier_name")


def map_columns(
    df: DataFrame, id_column: str, source_column: str, name_column: str
) -> DataFrame:
    """Rename the three given columns to ``i``, ``source`` and ``supplier_name``.

    Raises ``ValueError`` if one is missing, ambiguous or given twice, or if another column has a standard name.
    """
    selected = [id_column, source_column, name_column]
    missing = [column for column in selected if df.columns.count(column) != 1]
    if missing:
        raise ValueError(
            f"missing or ambiguous columns {missing}; the table has {df.columns}"
        )
    if len(set(selected)) < len(selected):
        raise ValueError(f"the id, source and name columns collide: {selected}")
    conflicting = [
        column
        for column in df.columns
        if column.lower() in ROLE_COLUMNS and column not in selected
    ]
    if conflicting:
        raise ValueError(
            f"columns {conflicting} collide with the standard names {list(ROLE_COLUMNS)}"
        )
    column_mapping = dict(zip(selected, ROLE_COLUMNS))
    return df.toDF(*[column_mapping.get(column, column) for column in df.columns])


def ensure_input_columns(records: DataFrame) -> DataFrame:
    """Add ``normalized_name`` (null) and ``matched`` (false) if they are missing."""
    defaults = {"normalized_name": lit(None).cast("string"), "matched": lit(False)}
    missing = {
        column: value
        for column, value in defaults.items()
        if column not in records.columns
    }
    return records.withColumns(missing) if missing else records


def working_name() -> Column:
    """Return the name used for matching, which is null for an unnamed record."""
    return coalesce("normalized_name", normalize_or_null("supplier_name"))


def backfill_names(records: DataFrame) -> DataFrame:
    """Fill null ``normalized_name`` values with the working name. Stored names are kept, even if empty or stale."""
    return _prepare_for_cleaning(records).withColumn("normalized_name", working_name())


def backfill_names_in_place(records: DataFrame) -> DataFrame:
    """Backfill names like :func:`backfill_names`, but preserve partitioning and row order."""
    return ensure_input_columns(records).withColumn("normalized_name", working_name())


def select_id_and_name_columns(records: DataFrame) -> DataFrame:
    """Select the id and the columns needed to derive the working name."""
    return ensure_input_columns(records).select("i", "supplier_name", "normalized_name")


def with_name(records: DataFrame) -> DataFrame:
    """Add the working name as ``name``, keeping all records."""
    return _prepare_for_cleaning(records).withColumn("name", working_name())


def filter_named_records(records: DataFrame) -> DataFrame:
    """Drop unnamed records and add the working name as ``name``."""
    # Filtering on the derived column instead would make Spark normalize every name twice.
    is_named = col("normalized_name").isNotNull() | is_nonempty_after_cleaning(
        "supplier_name"
    )
    name = coalesce("normalized_name", normalize_name("supplier_name"), lit(""))
    return _prepare_for_cleaning(records).filter(is_named).withColumn("name", name)


def distinct_names(records: DataFrame) -> DataFrame:
    """Return the distinct working names, materialized."""
    return materialize(filter_named_records(records).select("name").distinct())


def name_counts(records: DataFrame) -> DataFrame:
    """Return the number of ``records`` per working name, materialized."""
    return materialize(
        filter_named_records(records).groupBy("name").agg(count("*").alias("records"))
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the ``update_id`` and ``normalized_name`` of the latest update for each record id."""
    return (
        updates.groupBy("i")
        .agg(F.max(struct("update_id", "normalized_name")).alias("last"))
        .select("i", "last.*")
    )


def apply_updates(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Set each record's ``normalized_name`` from its latest update, even if null, and add that ``update_id``.

    Updates for unknown ids are ignored.
    """
    latest = get_latest_updates(updates).toDF("i", "_update_id", "_corrected_name")
    has_update = col("_update_id").isNotNull()
    name = when(has_update, col("_corrected_name")).otherwise(col("normalized_name"))
    return (
        ensure_input_columns(records)
        .join(latest, "i", "left")
        .withColumns({"normalized_name": name, "update_id": col("_update_id")})
        .drop("_update_id", "_corrected_name")
    )


def with_id_status(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Parse the string id ``i`` into ``id_number``, and add an ``id_status`` indicating whether it is a valid key.

    The status is ``missing``, ``not_integer``, ``out_of_range``, ``repeated`` (another row has the same
    ``id_number`` and the same values in the ``within`` columns) or ``ok``. No rows are dropped.
    """
    keys = [*within, "id_number"]
    parsed = staged.withColumn("id_number", parse_id("i"))
    duplicates = (
        parsed.filter(col("id_number").isNotNull())
        .groupBy(*keys)
        .count()
        .filter(col("count") > 1)
        .select(*keys, lit("repeated").alias("id_status"))
    )
    status = coalesce(id_problem("i"), "id_status", lit("ok"))
    return skew_join(parsed, duplicates, keys, null_safe=True).withColumn(
        "id_status", status
    )


def require_numeric_ids(records: DataFrame) -> DataFrame:
    """Convert ``i`` to a number. Raises ``ValueError``, with examples, if string ids are invalid or duplicated."""
    if dict(records.dtypes)["i"] != "string":
        return records.withColumn("i", col("i").cast("bigint"))
    counts = records.groupBy(parse_id("i").alias("number")).agg(
        count("*").alias("uses"), F.min("i").alias("example")
    )
    examples = [
        row.example for row in counts.filter("number IS NULL OR uses > 1").take(5)
    ]
    if examples:
        raise ValueError(
            f"some ids are repeated or no whole numbers, such as {examples}"
        )
    return records.withColumn("i", parse_id("i"))


def _prepare_for_cleaning(records: DataFrame) -> DataFrame:
    return ensure_input_columns(
        repartition_if_small(records, "i") if "i" in records.columns else records
    )
