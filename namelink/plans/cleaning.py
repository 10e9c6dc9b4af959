"""Queries that clean, correct and export supplier names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from namelink.functions.text import normalize_name, is_nonempty_after_cleaning
from namelink.jobs.records import correct_records, in_id_ranges
from namelink.operators.naming import strip_terms
from namelink.operators.records import (
    apply_updates,
    backfill_names,
    ensure_input_columns,
    get_latest_updates,
    name_counts,
)
from namelink.sources.csv_files import read_export
from namelink.sources.store import Store
from namelink.sources.tables import read_table


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw supplier name with its normalized form."""
    records = read_table(spark, data_dir, "supplier_records")
    return records.select(
        "i", "supplier_name", normalize_name("supplier_name").alias("cleaned_name")
    )


def backfill_normalized(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Backfill missing normalized names, store the records, and return them with backfilled rows flagged."""
    records = ensure_input_columns(read_table(spark, data_dir, "supplier_records"))
    (store or Store.scratch(spark)).replace("supplier_records", backfill_names(records))
    is_backfilled = col("normalized_name").isNull() & coalesce(
        is_nonempty_after_cleaning("supplier_name"), lit(False)
    )
    flagged = backfill_names(records.withColumn("filled", is_backfilled))
    return flagged.select("i", "supplier_name", "normalized_name", "filled")


def apply_name_updates(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Apply the latest name update to each stored record, loading the records from ``data_dir`` if none are stored."""
    store = store or Store.scratch(spark)
    updates = read_table(spark, data_dir, "name_updates")
    if store.exists("supplier_records"):
        correct_records(store, "supplier_records", updates)
    else:
        records = read_table(spark, data_dir, "supplier_records")
        corrected = apply_updates(records, updates).drop("update_id")
        store.replace("supplier_records", in_id_ranges(corrected, "i", records))
    stored = store.read("supplier_records").select(
        "i", "supplier_name", "normalized_name"
    )
    return stored.join(
        get_latest_updates(updates).select("i", "update_id"), "i", "left"
    )


def export_cleaned_csv(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export the records with their normalized names as CSV, and read the export back."""
    records = backfill_names(read_table(spark, data_dir, "supplier_records"))
    export_df = records.select(
        "i", "source", "supplier_name", "category", "spend", "normalized_name"
    )
    export_dir = (store or Store.scratch(spark)).export_csv(
        "cleaned_records", export_df
    )
    return read_export(spark, export_dir).withColumn("i", col("i").cast("bigint"))


def strip_name_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip legal forms, towns and card terminal prefixes from each normalized name."""
    names = name_counts(read_table(spark, data_dir, "supplier_records"))
    return strip_terms(names, read_table(spark, data_dir, "detail_terms"))
