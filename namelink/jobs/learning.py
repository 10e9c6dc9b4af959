"""Train models and persist them with their accuracy metrics."""

import functools
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from namelink.operators.column_roles import (
    ROLE_KINDS,
    RoleModel,
    learn_roles,
    predict_positions,
    role_accuracy,
)
from namelink.operators.learning import LogisticModel, held_out_accuracy
from namelink.operators.match_model import classify_matches
from namelink.operators.name_model import choose_names
from namelink.session import materialize
from namelink.sources.deliveries import (
    FALLBACK_ENCODING,
    file_headers,
    parse_deliveries,
)
from namelink.sources.store import Store

logger = logging.getLogger(__name__)

MATCH_MODEL = "match_model"
NAME_MODEL = "name_model"
ROLE_MODEL = "column_role_model"


def train_match_model(
    store: Store, records: DataFrame, decision_log: DataFrame
) -> DataFrame:
    """Train and save ``match_model`` and ``match_model_accuracy``, and return predictions for all reviewed pairs."""
    return _save_model(store, MATCH_MODEL, *classify_matches(records, decision_log))


def train_name_model(store: Store, exported_pairs: DataFrame) -> DataFrame:
    """Train and save ``name_model`` and ``name_model_accuracy``, and return the prediction for each pair."""
    return _save_model(store, NAME_MODEL, *choose_names(exported_pairs))


def train_role_model(
    store: Store, deliveries: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Train and save ``column_role_model`` and its per-role ``_accuracy``, and return each file's predicted columns."""
    model, predictions = learn_roles(
        materialize(parse_deliveries(deliveries, fallback_encoding))
    )
    classifier_dfs = [
        classifier.to_frame(store.spark).withColumn("kind", lit(kind))
        for kind, classifier in model.classifiers.items()
    ]
    store.replace(f"{ROLE_MODEL}_endings", model.endings)
    store.replace(ROLE_MODEL, functools.reduce(DataFrame.union, classifier_dfs))
    accuracy = store.replace(
        f"{ROLE_MODEL}_accuracy", role_accuracy(predictions := materialize(predictions))
    )
    logger.info("trained %s: %s", ROLE_MODEL, accuracy.first().asDict())
    return predictions


def predict_column_roles(
    store: Store, deliveries: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Set each delivery's ``id_column``, ``source_column`` and ``name_column`` for staging, using the saved model.

    A delivery keeps its existing values if it is unreadable, has no rows, or has fewer than three columns.
    """
    model_df = store.read(ROLE_MODEL)
    chunks = materialize(parse_deliveries(deliveries, fallback_encoding))
    classifiers = {
        kind: LogisticModel.from_frame(
            model_df.filter(col("kind") == kind).drop("kind")
        )
        for kind in ROLE_KINDS
    }
    positions = predict_positions(
        chunks, RoleModel(classifiers, store.read(f"{ROLE_MODEL}_endings"))
    )
    predictions = materialize(
        file_headers(chunks).select("file_id", "header").join(positions, "file_id")
    )
    role_columns = {
        f"{kind}_column": expr(
            f"ifnull(get(header, {kind}_position - 1), {kind}_column)"
        )
        for kind in ROLE_KINDS
    }
    return (
        deliveries.join(predictions, "file_id", "left")
        .withColumns(role_columns)
        .select(*deliveries.columns)
    )


def _save_model(
    store: Store, name: str, model: LogisticModel, predictions: DataFrame
) -> DataFrame:
    store.replace(name, model.to_frame(store.spark))
    accuracy = store.replace(f"{name}_accuracy", held_out_accuracy(predictions))
    logger.info("trained %s: %s", name, accuracy.first().asDict())
    return predictions
