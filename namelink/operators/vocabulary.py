"""Word frequency statistics for names, and frequency-aware matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from namelink.defaults import THRESHOLD
from namelink.functions.join_keys import value_blocking_keys
from namelink.functions.text import ColumnOrName, as_column, distinct_words, words
from namelink.operators.similarity import similar_pairs
from namelink.operators.skew import skew_join
from namelink.session import materialize

FREQUENCY_CAP = 50


def common_words(names: DataFrame, min_names: int = 2) -> DataFrame:
    """From ``name, records``, return counts for each word in at least ``min_names`` names, including as the last word."""
    last_word = try_element_at(words("name"), lit(-1))
    return (
        names.select(
            explode(distinct_words("name")).alias("token"),
            last_word.alias("last"),
            "records",
        )
        .groupBy("token")
        .agg(
            F.count("*").alias("names"),
            F.sum("records").alias("records"),
            count_if(col("token") == col("last")).alias("as_last"),
        )
        .filter(col("names") >= min_names)
        .withColumn("name_share", try_divide("names", lit(names.count())))
    )


def with_word_counts(names: DataFrame) -> DataFrame:
    """Add ``word_counts``: a sorted array of each distinct ``word`` in the name and the number of ``names`` containing it."""
    exploded = names.select("*", explode_outer(distinct_words("name")).alias("word"))
    counts = materialize(exploded.groupBy("word").agg(F.count("*").alias("names")))
    entry = when(col("word").isNotNull(), struct("word", "names"))
    word_counts = sort_array(collect_list(entry)).alias("word_counts")
    return skew_join(exploded, counts, "word").groupBy(*names.columns).agg(word_counts)


def idf_weighted_overlap(
    counts_a: ColumnOrName, counts_b: ColumnOrName, total_names: int
) -> Column:
    """Return the weighted Jaccard similarity of two word sets. A word in ``n`` names has weight ln(1 + total_names / n)."""

    def sum_idf_weights(entries: Column) -> Column:
        # Sum in sorted order so that identical word sets score exactly 1 despite floating-point rounding.
        counts = sort_array(entries["names"])
        return aggregate(
            counts, lit(0.0), lambda acc, count: acc + log1p(total_names / count)
        )

    overlap = try_divide(
        sum_idf_weights(array_intersect(counts_a, counts_b)),
        sum_idf_weights(array_union(counts_a, counts_b)),
    )
    return coalesce(overlap, lit(0.0))


def max_log_frequency(word_counts: Column) -> Column:
    """Return ln(1 + n), where ``n`` is the name count of the most frequent word, or 0 if there are no words."""
    return log1p(coalesce(array_max(word_counts["names"]), lit(0)))


def rare_words(word_counts: ColumnOrName, frequency_cap: float) -> Column:
    """Return the words that occur in at most ``frequency_cap`` names."""
    return F.filter(
        as_column(word_counts), lambda entry: entry["names"] <= frequency_cap
    )["word"]


def pairs_with_rarity(names: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return similar pairs with a ``rarity_score``, which is low when the names share only common words."""
    rarity_score = idf_weighted_overlap(
        "word_counts_a", "word_counts_b", names.count()
    ).alias("rarity_score")
    return similar_pairs(materialize(with_word_counts(names)), threshold).select(
        "name_a", "name_b", "score", rarity_score
    )


def pairs_sharing_rare_word(
    names: DataFrame, threshold: float = THRESHOLD, frequency_cap: int = FREQUENCY_CAP
) -> DataFrame:
    """Return similar pairs by blocking on rare words. Other pairs are missed, but cost is linear in the number of names."""
    with_rare_words = with_word_counts(names).select(
        "name", rare_words("word_counts", frequency_cap).alias("rare")
    )
    pairs = similar_pairs(
        materialize(with_rare_words), threshold, keys=value_blocking_keys(col("rare"))
    )
    return pairs.select(
        "name_a",
        "name_b",
        "score",
        size(array_intersect("rare_a", "rare_b")).alias("rare_tokens"),
    )
