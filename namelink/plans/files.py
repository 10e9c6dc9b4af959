"""Queries over delivered files."""

from pyspark.sql import DataFrame, SparkSession

from namelink.defaults import THRESHOLD
from namelink.jobs.delivered import update_row_history, standardize
from namelink.jobs.learning import train_role_model
from namelink.jobs.staging import (
    match_deliveries,
    match_pooled_deliveries,
    merge_deliveries,
    scan_cells,
    stage_deliveries,
)
from namelink.operators.column_roles import POSITION_COLUMNS
from namelink.operators.records import with_id_status
from namelink.operators.staging import build_manifest, build_header_map, with_status
from namelink.session import materialize
from namelink.sources.deliveries import (
    FALLBACK_ENCODING,
    file_headers,
    is_workbook,
    parse_deliveries,
    with_format,
)
from namelink.sources.store import Store
from namelink.sources.tables import read_table, read_table_with_row_index


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, format and text encoding of every delivered file."""
    profiled = with_format(read_table(spark, data_dir, "landing_files"))
    return profiled.select("file_id", "path", "size_bytes", "file_format", "encoding")


def csv_scan(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return every cell of the delivered CSV files as a string."""
    return scan_cells(
        store or Store.scratch(spark),
        read_table(spark, data_dir, "landing_files").filter(~is_workbook()),
    )


def xlsx_scan(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return every cell in the first sheet of each delivered workbook as a string."""
    return scan_cells(
        store or Store.scratch(spark),
        read_table(spark, data_dir, "landing_files").filter(is_workbook()),
    )


def map_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column of each readable file to its staging column name."""
    return build_header_map(
        file_headers(parse_deliveries(read_table(spark, data_dir, "landing_files")))
    )


def staging_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target staging table or the rejection reason for every delivery."""
    headers = materialize(
        with_status(
            file_headers(parse_deliveries(read_table(spark, data_dir, "landing_files")))
        )
    )
    return build_manifest(headers).select(
        "file_id", "table_name", "status", "column_count", "row_count"
    )


def stage_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stage every valid delivery as a timestamp-named table of string columns."""
    return stage_deliveries(
        store or Store.scratch(spark), read_table(spark, data_dir, "landing_files")
    )


def stage_and_match_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stage every valid delivery and find the duplicates within each."""
    return match_deliveries(
        store or Store.scratch(spark), read_table(spark, data_dir, "landing_files")
    ).drop("id")


def merge_redelivered_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Merge all versions of each path into one current row per ID."""
    return merge_deliveries(
        store or Store.scratch(spark), read_table(spark, data_dir, "landing_files")
    )


def match_across_deliveries(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    threshold: float = THRESHOLD,
    fallback_encoding: str = FALLBACK_ENCODING,
) -> DataFrame:
    """Find duplicates within and across each customer's current files."""
    store = store or Store.scratch(spark)
    deliveries = read_table(spark, data_dir, "landing_files")
    return match_pooled_deliveries(
        store, deliveries, threshold, fallback_encoding=fallback_encoding
    )


def standardize_deliveries(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each customer's current files with a standardized supplier name on every row."""
    return standardize(
        store or Store.scratch(spark),
        read_table(spark, data_dir, "landing_files"),
        threshold,
    )


def delivery_history(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Track when each ID in each delivered path was inserted, updated or deleted."""
    return update_row_history(
        store or Store.scratch(spark), read_table(spark, data_dir, "landing_files")
    )


def learn_column_roles(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Train a model on senders' column choices, and predict the ID, source and name columns of every file."""
    predictions = train_role_model(
        store or Store.scratch(spark), read_table(spark, data_dir, "landing_files")
    )
    return predictions.select("file_id", "split", *POSITION_COLUMNS)


def validate_staged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ledger row's string ID is valid as a numeric key."""
    payees = read_table_with_row_index(
        spark, data_dir, "ledger_payees", "set_id", "i", "source", "supplier_name"
    )
    return with_id_status(payees, within=["set_id"]).drop("row_in_file")
