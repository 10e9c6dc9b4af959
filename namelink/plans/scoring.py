"""Queries that score the distinct name pairs in an export, without normalizing them first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namelink.defaults import THRESHOLD
from namelink.functions.scores import (
    partial_score,
    token_set_score,
    token_sort_score,
    weighted_score,
)
from namelink.operators.naming import NAME_PAIR_KEY
from namelink.session import repartition_by_size
from namelink.sources.tables import read_table


def token_sort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair's similarity, ignoring word order."""
    return _read_distinct_name_pairs(spark, data_dir).withColumn(
        "sort_score", token_sort_score(*NAME_PAIR_KEY)
    )


def token_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair's similarity, ignoring repeated and extra words."""
    return _read_distinct_name_pairs(spark, data_dir).withColumn(
        "set_score", token_set_score(*NAME_PAIR_KEY)
    )


def partial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the shorter name against the best-matching substring of the longer name."""
    return _read_distinct_name_pairs(spark, data_dir).withColumn(
        "partial_score", partial_score(*NAME_PAIR_KEY)
    )


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted score used for all matching, and flag pairs that meet the match threshold."""
    scored = _read_distinct_name_pairs(spark, data_dir).withColumn(
        "score", weighted_score(*NAME_PAIR_KEY)
    )
    return scored.withColumn("is_match", col("score") >= THRESHOLD)


def _read_distinct_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_by_size(
        read_table(spark, data_dir, "pair_exports")
        .select(*NAME_PAIR_KEY)
        .dropna()
        .distinct(),
        *NAME_PAIR_KEY
    )
