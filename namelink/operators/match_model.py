"""Train a classifier on review verdicts to predict whether two records are the same supplier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    least,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
)

from namelink.defaults import THRESHOLD
from namelink.functions.scores import (
    blend_scores,
    partial_score,
    token_set_score,
    token_sort_score,
)
from namelink.functions.text import normalize_name
from namelink.operators.learning import LogisticModel, assign_split
from namelink.operators.records import filter_named_records
from namelink.operators.results import PAIR_KEY
from namelink.operators.review import judged_records, verdicts, with_records
from namelink.operators.skew import skew_join
from namelink.operators.vocabulary import (
    max_log_frequency,
    idf_weighted_overlap,
    with_word_counts,
)
from namelink.session import materialize, repartition_by_size


def classify_matches(
    records: DataFrame, review_log: DataFrame
) -> tuple[LogisticModel, DataFrame]:
    """Fit a match classifier to the review verdicts in the ``train`` split.

    Returns the model and every reviewed pair of named records with its ``split`` (``train``, ``test``
    or ``pending``), ``label``, ``probability``, ``predicted``, and the rule-based ``baseline`` prediction.
    """
    status = col("validation_status")
    split = when(status == "pending", "pending").otherwise(assign_split("source_id"))
    reviewed_pairs = materialize(
        verdicts(review_log).select(
            *PAIR_KEY, split.alias("split"), (status == "approved").alias("label")
        )
    )
    examples = with_match_features(reviewed_pairs, records)
    features = [
        column for column in examples.columns if column not in reviewed_pairs.columns
    ]

    model = LogisticModel.fit(examples.filter(col("split") == "train"), features)
    baseline = (
        blend_scores(col("sort_score"), col("set_score"), col("partial_score"))
        >= THRESHOLD
    )
    scored = examples.withColumns(
        {"probability": model.probability(), "baseline": baseline}
    ).drop(*features)
    return model, scored.withColumn("predicted", col("probability") >= 0.5)


def with_match_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the match model's feature columns to id pairs, dropping pairs with an unnamed record."""
    names = filter_named_records(records).select("name").distinct()
    normalized_names = materialize(
        names.select(normalize_name("name").alias("name")).distinct()
    )
    category = (
        col("category") if "category" in records.columns else lit(None).cast("string")
    )
    record_attributes = filter_named_records(judged_records(records, pairs)).select(
        "i",
        "name",
        "source",
        category.alias("category"),
        normalize_name("name").alias("cleaned"),
    )
    word_counts = with_word_counts(normalized_names).withColumnRenamed(
        "name", "cleaned"
    )
    enriched_pairs = materialize(
        with_records(
            pairs, materialize(skew_join(record_attributes, word_counts, "cleaned"))
        )
    )
    features = [
        feature.cast("double").alias(name)
        for name, feature in _feature_expressions(normalized_names.count()).items()
    ]
    return materialize(
        repartition_by_size(enriched_pairs, *PAIR_KEY).select(*pairs.columns, *features)
    )


def _feature_expressions(num_names: int) -> dict[str, Column]:
    """Build features that distinguish spelling variants of one supplier from different suppliers with similar names."""
    only_a = array_except("word_counts_a", "word_counts_b")
    only_b = array_except("word_counts_b", "word_counts_a")
    unspaced_a, unspaced_b = (replace(f"cleaned_{side}", lit(" ")) for side in "ab")
    return {
        "sort_score": token_sort_score("name_a", "name_b"),
        "set_score": token_set_score("name_a", "name_b"),
        "partial_score": partial_score("name_a", "name_b"),
        "cleaned_set_score": token_set_score("cleaned_a", "cleaned_b"),
        "unspaced_score": token_sort_score(unspaced_a, unspaced_b),
        "unspaced_fit": partial_score(unspaced_a, unspaced_b),
        "rarest_word_fit": least(
            partial_score(_rarest_word("word_counts_a"), unspaced_b),
            partial_score(_rarest_word("word_counts_b"), unspaced_a),
        ),
        "own_words_score": token_sort_score(
            array_join(only_a["word"], " "), array_join(only_b["word"], " ")
        ),
        "rarity_overlap": idf_weighted_overlap(
            "word_counts_a", "word_counts_b", num_names
        ),
        "both_have_own_words": least(size(only_a), size(only_b)) > 0,
        "own_words_are_common": least(
            max_log_frequency(only_a), max_log_frequency(only_b)
        ),
        "same_source": coalesce(col("source_a") == col("source_b"), lit(False)),
        "same_category": coalesce(col("category_a") == col("category_b"), lit(False)),
    }


def _rarest_word(word_counts: str) -> Column:
    by_count = transform(
        word_counts, lambda entry: struct(entry["names"], entry["word"].alias("word"))
    )
    return coalesce(array_min(by_count)["word"], lit(""))
