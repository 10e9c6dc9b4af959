"""Queries that read a table as a stream, process all available data and return the stored result.

When rerun with the same store, each query resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from namelink.sources.store import Store
from namelink.sources.tables import read_table, stream_table
from namelink.streaming.files import DELIVERED_ROWS, build_staging_writer
from namelink.streaming.matching import (
    NAME_PAIRS,
    TAGGED_RECORDS,
    build_matching_writer,
    build_tagging_writer,
)
from namelink.streaming.records import (
    CURRENT_NAMES,
    LOAD_PROGRESS,
    build_corrections_writer,
    build_load_progress_writer,
)
from namelink.streaming.runner import run_available_now


def stream_stage_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stage and clean supplier files as they are delivered."""
    store = store or Store.scratch(spark)
    run_available_now(
        build_staging_writer(store, stream_table(spark, data_dir, "landing_files"))
    )
    return store.read(DELIVERED_ROWS)


def stream_match_names(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Match each new name against all names seen so far, and store each similar pair once."""
    store = store or Store.scratch(spark)
    run_available_now(
        build_matching_writer(store, stream_table(spark, data_dir, "supplier_records"))
    )
    return store.read(NAME_PAIRS)


def stream_approved_lookup(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Tag incoming records with their best-matching approved supplier."""
    store = store or Store.scratch(spark)
    approved = read_table(spark, data_dir, "approved_suppliers")
    run_available_now(
        build_tagging_writer(
            store, stream_table(spark, data_dir, "supplier_records"), approved
        )
    )
    return store.read(TAGGED_RECORDS)


def stream_name_updates(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Apply a stream of name corrections to the records, handling late and duplicate events."""
    store = store or Store.scratch(spark)
    records = read_table(spark, data_dir, "supplier_records")
    run_available_now(
        build_corrections_writer(
            store, stream_table(spark, data_dir, "name_updates"), records
        )
    )
    return store.read(CURRENT_NAMES)


def stream_load_progress(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report daily counts of incoming records and new names."""
    store = store or Store.scratch(spark)
    run_available_now(
        build_load_progress_writer(
            store, stream_table(spark, data_dir, "supplier_records")
        )
    )
    return store.read(LOAD_PROGRESS)
