"""Learn which columns of a delivered file hold the id, source and name, using senders' selections as labels.

A column's features describe its cell values, how they compare with the other columns in the file, and the roles in
which the same suffixes appeared in training, as business unit codes do. Headers and positions are not features,
so the model generalizes to files in other languages and layouts.
"""

import functools
import itertools
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    ifnull,
    isnull,
    lit,
    log1p,
    lower,
    regexp_count,
    right,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from namelink.operators.learning import LogisticModel
from namelink.operators.skew import skew_join
from namelink.session import materialize
from namelink.sources.deliveries import file_cells, file_headers

ROLE_KINDS = ("id", "source", "name")
POSITION_COLUMNS = [f"{kind}_position" for kind in ROLE_KINDS]
# One in this many paths is held out, along with all its versions, because those are near-duplicates.
HOLDOUT_MODULUS = 3

_COLUMN_KEY = ["file_id", "column_no"]
_SUFFIX_LENGTH = 3


class RoleModel(NamedTuple):
    """One classifier per role, and ``endings``: each cell suffix's count of training columns, in total and per role."""

    classifiers: Mapping[str, LogisticModel]
    endings: DataFrame


def learn_roles(chunks: DataFrame) -> tuple[RoleModel, DataFrame]:
    """Fit a model on the ``train`` split of the parsed deliveries.

    Returns the model and predictions for each file with at least one row and three columns: its ``split``, the
    predicted ``POSITION_COLUMNS``, and the sender's positions as ``label``. A file is ``unlabelled`` unless the
    sender selected three distinct headers that each occur exactly once.
    """
    headers = file_headers(chunks)
    first_ids = materialize(
        headers.groupBy("path").agg(F.min("file_id").alias("first_id"))
    )
    selected_headers = array(*[f"{kind}_column" for kind in ROLE_KINDS])
    occurs_once = forall(
        selected_headers,
        lambda selected: size(F.filter("header", lambda text: text == selected)) == 1,
    )
    positions = transform(
        selected_headers,
        lambda selected: array_position("header", selected).cast("int"),
    )
    label = when(
        occurs_once & (size(array_distinct(selected_headers)) == len(ROLE_KINDS)),
        positions,
    )
    split = when(label.isNull(), "unlabelled").when(
        col("first_id") % HOLDOUT_MODULUS == 0, "test"
    )
    files = skew_join(headers, first_ids, "path", null_safe=True)
    files = materialize(
        files.select(
            "file_id", split.otherwise("train").alias("split"), label.alias("label")
        )
    )

    role_flags = [
        (col("label")[index] == col("column_no")).cast("long").alias(kind)
        for index, kind in enumerate(ROLE_KINDS)
    ]
    train_files = files.filter("split = 'train'")
    role_counts = [F.sum(kind).alias(kind) for kind in ROLE_KINDS]
    suffix_roles = (
        _extract_suffixes(chunks)
        .join(train_files, "file_id")
        .select("ending", *role_flags)
    )
    suffix_counts = materialize(
        suffix_roles.groupBy("ending").agg(count("*").alias("columns"), *role_counts)
    )

    features = _build_column_features(chunks, suffix_counts, train_files)
    examples = materialize(
        features.join(train_files, "file_id").select(*features.columns, *role_flags)
    )
    feature_names = [column for column in features.columns if column not in _COLUMN_KEY]
    classifiers = {
        kind: LogisticModel.fit(
            examples.withColumn("label", col(kind) > 0), feature_names
        )
        for kind in ROLE_KINDS
    }
    return RoleModel(classifiers, suffix_counts), files.join(
        _select_best_positions(features, classifiers), "file_id"
    )


def predict_positions(chunks: DataFrame, model: RoleModel) -> DataFrame:
    """Predict ``POSITION_COLUMNS`` for each parsed delivery with at least one row and three columns."""
    empty_train_files = chunks.limit(0).select(
        "file_id", lit(None).cast("array<int>").alias("label")
    )
    return _select_best_positions(
        _build_column_features(chunks, model.endings, empty_train_files),
        model.classifiers,
    )


def role_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on the ``test`` split, for each role and for all three together."""
    is_correct = {
        kind: col("label")[index] == col(POSITION_COLUMNS[index])
        for index, kind in enumerate(ROLE_KINDS)
    }
    is_correct["whole"] = col("label") == array(*POSITION_COLUMNS)
    accuracies = [
        avg(correct.cast("int")).alias(f"{kind}_accuracy")
        for kind, correct in is_correct.items()
    ]
    return predictions.filter("split = 'test'").agg(
        count("*").alias("test_files"), *accuracies
    )


def _extract_cells(chunks: DataFrame) -> DataFrame:
    return file_cells(chunks.filter(size("header") >= len(ROLE_KINDS))).withColumn(
        "cell", trim("cell")
    )


def _extract_suffixes(chunks: DataFrame) -> DataFrame:
    suffix = lower(right("cell", lit(_SUFFIX_LENGTH))).alias("ending")
    return _extract_cells(chunks).select(*_COLUMN_KEY, suffix).dropna().distinct()


def _build_column_features(
    chunks: DataFrame, suffix_counts: DataFrame, train_files: DataFrame
) -> DataFrame:
    """Compute each column's features. Columns in ``train_files`` use leave-one-out ``suffix_counts``."""

    def suffix_role_rate(role_index: int, kind: str) -> Column:
        own_count = col("label")[role_index].eqNullSafe(col("column_no")).cast("int")
        return avg(
            ifnull(
                (col(kind) - own_count)
                / (col("columns") + isnull("label").cast("int")),
                lit(0.0),
            )
        )

    def aggregate_features(
        df: DataFrame, expressions: Mapping[str, Column]
    ) -> DataFrame:
        # Round away differences caused by Spark's summation order, so that a rerun produces the same model.
        return df.groupBy(*_COLUMN_KEY).agg(
            *[
                F.round(expr.cast("double"), 6).alias(name)
                for name, expr in expressions.items()
            ]
        )

    suffixes = skew_join(_extract_suffixes(chunks), suffix_counts, "ending").join(
        train_files, "file_id", "left"
    )
    suffix_features = aggregate_features(
        suffixes,
        {
            f"ends_like_{kind}": suffix_role_rate(index, kind)
            for index, kind in enumerate(ROLE_KINDS)
        },
    )
    features = (
        aggregate_features(_extract_cells(chunks), _feature_expressions())
        .join(suffix_features, _COLUMN_KEY, "left")
        .fillna(0.0)
    )
    file_window = Window.partitionBy("file_id")
    feature_names = features.drop(*_COLUMN_KEY).columns
    return materialize(
        features.withColumns(
            {
                f"{name}_lag": F.max(name).over(file_window) - col(name)
                for name in feature_names
            }
        )
    )


def _select_best_positions(
    features: DataFrame, classifiers: Mapping[str, LogisticModel]
) -> DataFrame:
    """Select each file's jointly most likely distinct ``POSITION_COLUMNS`` (1-based). The leftmost wins ties."""

    def top_candidates(kind: str) -> Column:
        # The other roles take at most two columns, so the best choice is always among a role's top three.
        candidate = struct((-classifiers[kind].log_odds()).alias("doubt"), "column_no")
        return F.slice(sort_array(collect_list(candidate)), 1, len(ROLE_KINDS)).alias(
            kind
        )

    candidates = features.groupBy("file_id").agg(*map(top_candidates, ROLE_KINDS))
    assignments = functools.reduce(
        lambda df, kind: df.withColumn(kind, explode(kind)), ROLE_KINDS, candidates
    )
    all_distinct = " AND ".join(
        f"{kind_a}.column_no <> {kind_b}.column_no"
        for kind_a, kind_b in itertools.combinations(ROLE_KINDS, 2)
    )
    positions = [
        col(kind)["column_no"].alias(position)
        for kind, position in zip(ROLE_KINDS, POSITION_COLUMNS)
    ]
    best = F.min(
        struct(
            sum(col(kind)["doubt"] for kind in ROLE_KINDS).alias("doubt"), *positions
        )
    ).alias("best")
    return (
        assignments.filter(all_distinct)
        .groupBy("file_id")
        .agg(best)
        .select("file_id", "best.*")
        .drop("doubt")
    )


def _feature_expressions() -> dict[str, Column]:
    cell, length = col("cell"), F.length("cell")

    def cell_match_ratio(pattern: str) -> Column:
        return count_if(cell.rlike(pattern)) / count("*")

    def char_match_ratio(char_class: str) -> Column:
        return try_divide(F.sum(regexp_count(cell, lit(char_class))), F.sum(length))

    integer_ratio = cell_match_ratio(r"\A\d+(\.0)?\z")
    distinct_ratio = count_distinct(lower(cell)) / count("*")
    return {
        "filled": count(cell) / count("*"),
        "whole_numbers": integer_ratio,
        "amounts": cell_match_ratio(r"\p{Sc}|\d[.,]\d\d"),
        "coded_labels": cell_match_ratio(r"\A\d+\W+\p{L}"),
        "capitalized": cell_match_ratio(r"\A\p{Lu}"),
        "several_words": cell_match_ratio(r"\p{L} +\p{L}"),
        "letters": char_match_ratio(r"\p{L}"),
        "capitals": char_match_ratio(r"\p{Lu}"),
        "digits": char_match_ratio(r"\d"),
        "length": avg(log1p(length)),
        "length_spread": stddev_pop(log1p(length)),
        "constant": count_distinct(lower(cell)) <= 1,
        "distinct": distinct_ratio,
        "distinct_numbers": distinct_ratio * integer_ratio,
        "distinct_text": distinct_ratio * char_match_ratio(r"\p{L}"),
    }
