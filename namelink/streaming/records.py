"""Streaming jobs that incrementally maintain the name correction and load progress tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when
from pyspark.sql.streaming import DataStreamWriter

from namelink.functions.values import to_utc_wall_time
from namelink.operators.records import ensure_input_columns, with_name
from namelink.sources.store import Store
from namelink.streaming.runner import build_batch_writer

CURRENT_NAMES = "current_names"
LOAD_TOTALS = "load_totals"
LOAD_PROGRESS = "load_progress"


def build_corrections_writer(
    store: Store, updates: DataFrame, records: DataFrame
) -> DataStreamWriter:
    """Build a writer that upserts each corrected record's latest name into ``current_names``.

    Tolerates late and duplicate updates.
    """
    original_names = ensure_input_columns(records).select(
        "i", col("normalized_name").alias("original_name")
    )
    latest_updates = (
        updates.dropDuplicates(["update_id"])
        .groupBy("i")
        .agg(
            max_by("normalized_name", "update_id").alias("normalized_name"),
            F.max("update_id").alias("update_id"),
            count("*").alias("updates"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        store.upsert(CURRENT_NAMES, original_names.join(batch_df, "i"), ["i"])
        store.expire(CURRENT_NAMES)

    return build_batch_writer(
        latest_updates, store, CURRENT_NAMES, upsert_batch, "update"
    )


def build_load_progress_writer(store: Store, records: DataFrame) -> DataStreamWriter:
    """Build a writer that maintains counts of loaded records and new names per UTC day in ``load_progress``.

    Each record is aggregated by both day and name, so the streaming state has one entry per day and one
    per name. A late record can change a name's first-seen date, which updates the report for two days.
    """

    def refresh_report(batch_df: DataFrame, _: int) -> None:
        store.replace(
            LOAD_PROGRESS,
            _aggregate_by_day(store.upsert(LOAD_TOTALS, batch_df, ["kind", "key"])),
        )
        store.expire(LOAD_TOTALS)

    totals = (
        with_name(records.dropna(subset="loaded_at"))
        .withColumn("day", to_utc_wall_time("loaded_at").cast("date"))
        .selectExpr(
            "i",
            "name",
            "day",
            "stack(2, 'day', CAST(day AS string), 'name', name) AS (kind, key)",
        )
        .dropna(subset="key")
        .groupBy("kind", "key")
        .agg(
            F.min("day").alias("load_date"),
            count("*").alias("records"),
            count_if(col("name").isNull()).alias("unnamed_records"),
            F.max("i").alias("highest_id"),
        )
    )
    return build_batch_writer(totals, store, LOAD_PROGRESS, refresh_report, "update")


def _aggregate_by_day(totals: DataFrame) -> DataFrame:
    def daily_metric(column: str) -> Column:
        return F.max(when(col("kind") == "day", col(column))).alias(column)

    new_name_count = count_if(col("kind") == "name").alias("new_names")
    return totals.groupBy("load_date").agg(
        daily_metric("records"),
        daily_metric("unnamed_records"),
        new_name_count,
        daily_metric("highest_id"),
    )
