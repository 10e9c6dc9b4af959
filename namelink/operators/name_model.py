"""Train a model on reviewers' choices to predict which of two names is canonical."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    replace,
    size,
    when,
)

from namelink.functions.text import normalize_or_null
from namelink.operators.learning import LogisticModel, assign_split
from namelink.operators.naming import NAME_PAIR_KEY, with_preferences
from namelink.operators.skew import skew_join
from namelink.operators.vocabulary import max_log_frequency, with_word_counts
from namelink.session import materialize


def choose_names(exported_rows: DataFrame) -> tuple[LogisticModel, DataFrame]:
    """Fit a model to the ``new_name`` values that reviewers assigned to pairs in the ``train`` split.

    Returns the model and every pair of normalized names ``name_a < name_b`` with its ``split``
    (``train``, ``test`` or ``unlabelled``) and ``chosen_name``. ``label``, ``predicted`` and
    ``baseline`` indicate whether the reviewers, the model and the naming rule, respectively, prefer ``name_a``.
    """
    # Features are differences between the two names, so the choice does not depend on pair order.
    features_a = _feature_expressions("source", "matched")
    features_b = _feature_expressions("matched", "source")
    features = {
        name: features_a[name].cast("double") - features_b[name].cast("double")
        for name in features_a
    }
    examples = materialize(
        _build_labeled_pairs(exported_rows).select(
            col("source_string").alias("name_a"),
            col("matched_string").alias("name_b"),
            when(col("lead") == 0, "unlabelled")
            .otherwise(assign_split("first_row_no"))
            .alias("split"),
            (col("lead") > 0).alias("label"),
            features_a["preferred_by_rule"].alias("baseline"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )

    model = LogisticModel.fit(
        examples.filter(col("split") == "train"), list(features), intercept=False
    )
    predicted = when(col("probability") == 0.5, col("baseline")).otherwise(
        col("probability") > 0.5
    )
    predictions = (
        examples.withColumn("probability", model.probability())
        .withColumn("predicted", predicted)
        .withColumn(
            "chosen_name",
            when(col("predicted"), col("name_a")).otherwise(col("name_b")),
        )
    )
    return model, predictions.drop(*features)


def _build_labeled_pairs(exported_rows: DataFrame) -> DataFrame:
    """Return each pair of differing normalized names with the first's vote margin (``lead``) and per-name stats."""
    normalized_columns = [
        normalize_or_null(column).alias(column)
        for column in [*NAME_PAIR_KEY, "new_name"]
    ]
    rows = materialize(exported_rows.select("row_no", *normalized_columns))
    first = least(*NAME_PAIR_KEY)
    second = greatest(*NAME_PAIR_KEY)
    vote_margin = count_if(col("new_name") == first) - count_if(
        col("new_name") == second
    )
    votes = (
        rows.filter(col("source_string") != col("matched_string"))
        .groupBy(first.alias("source_string"), second.alias("matched_string"))
        .agg(vote_margin.alias("lead"), F.min("row_no").alias("first_row_no"))
    )
    names = (
        rows.select(explode(array(*NAME_PAIR_KEY)).alias("name")).dropna().distinct()
    )
    word_counts = materialize(with_word_counts(names))
    pairs = with_preferences(votes, rows)
    for side in ("source", "matched"):
        pairs = skew_join(
            pairs, word_counts.toDF(f"{side}_string", f"{side}_words"), f"{side}_string"
        )
    return pairs


def _feature_expressions(side: str, other_side: str) -> dict[str, Column]:
    """Build features that indicate whether a name is canonical or a misspelt, truncated or padded variant."""
    name = col(f"{side}_string")
    other_name = col(f"{other_side}_string")
    preference = col(f"{side}_preference")
    word_counts = col(f"{side}_words")
    unshared_words = array_except(word_counts, f"{other_side}_words")
    equal_ignoring_spaces = replace(name, lit(" ")) == replace(other_name, lit(" "))
    return {
        "preferred_by_rule": preference < col(f"{other_side}_preference"),
        "words": log(preference["words"]),
        "length": log(preference["length"]),
        "occurrences": log(-preference["rarity"]),
        "repeats_a_word": preference["words"] > size(word_counts),
        "rarest_word": log(array_min(word_counts["names"])),
        "has_unique_word": array_min(word_counts["names"]) == 1,
        "own_words": log1p(size(unshared_words)),
        "commonest_own_word": max_log_frequency(unshared_words),
        "cut_short": other_name.startswith(name)
        & ~other_name.startswith(concat(name, lit(" "))),
        "ends_the_other": other_name.endswith(name),
        "joins_words": equal_ignoring_spaces & (length(name) < length(other_name)),
    }
