"""Queries that suggest canonical names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namelink.jobs.learning import train_name_model
from namelink.jobs.matching import MatchJob
from namelink.jobs.naming import match_and_suggest_names, suggest_names_for_new_pairs
from namelink.operators.naming import (
    NamingModel,
    attach_suggestions,
    blank_as_null,
    deduplicate_pairs,
    build_rename_map,
    suggest_by_rule,
    with_request,
)
from namelink.sources.models import get_configured_model
from namelink.sources.store import Store
from namelink.sources.tables import read_table


def suggestion_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one naming request per distinct pair in the export."""
    requests = with_request(
        deduplicate_pairs(_read_pair_exports(spark, data_dir), ["row_no"])
    )
    return requests.select(
        col("row_no").alias("first_row_no"), "row_count", "request.*"
    )


def suggest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest one canonical name per distinct pair, using rules instead of a model."""
    pairs = _read_pair_exports(spark, data_dir)
    return suggest_by_rule(deduplicate_pairs(pairs, ["row_no"]), pairs)


def name_pairs_with_model(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    model: NamingModel | None = None,
) -> DataFrame:
    """Return every export row with the name that ``model`` (default: the configured model) suggests for its pair."""
    pairs = _read_pair_exports(spark, data_dir)
    model = model or get_configured_model(spark)
    return attach_suggestions(
        pairs,
        suggest_names_for_new_pairs(
            store or Store.scratch(spark), pairs, ["row_no"], model
        ),
    )


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a consistent rename map by resolving pairwise suggestions transitively."""
    return build_rename_map(_read_pair_exports(spark, data_dir))


def learn_name_choice(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Train a model on reviewers' choices, and predict which name to keep for every pair."""
    predictions = train_name_model(
        store or Store.scratch(spark), read_table(spark, data_dir, "pair_exports")
    )
    return predictions.select("name_a", "name_b", "split", "chosen_name")


def match_and_name_suppliers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Match all records, then suggest one canonical name for each distinct pair of matched names."""
    job = MatchJob(store or Store.scratch(spark), "supplier_records")
    return match_and_suggest_names(job, read_table(spark, data_dir, job.table)).select(
        "source_string",
        "matched_string",
        col("row_count").alias("match_count"),
        col("source_id").alias("first_source_id"),
        col("matched_id").alias("first_matched_id"),
        "similarity_score",
        "source",
        "suggested_new_name",
    )


def _read_pair_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_as_null(read_table(spark, data_dir, "pair_exports"))
