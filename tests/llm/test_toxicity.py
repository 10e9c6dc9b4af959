"""Tests for the toxicity classifier. The insults used here are made-up words."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from namelink.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    minimize_pu_risk,
    pu_risk,
    score_toxicity,
    train,
    train_from_labels,
)
from namelink.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def is_toxic(doc_id):
    return doc_id % 7 == 0


def text_of(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(rng.choice([20, 80, 300, 900]), doc_id).split()
    for _ in range(is_toxic(doc_id) * (2 + len(words) // 80)):
        insult = rng.choice(
            ["Wretchq", "xylch!", "churlw" + generate_text(1, rng.random())]
        )
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_corpus_df(spark, doc_ids):
    return make_documents_df(spark, [(doc_id, text_of(doc_id)) for doc_id in doc_ids])


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(is_toxic(i))) for i in range(0, 1_200, 2)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (-99, 1),
    ]
    docs_df = make_corpus_df(spark, range(1_200)).union(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    return train_from_labels(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_drops_unseen_toxic_texts_and_keeps_clean_texts(spark, model):
    unseen_ids = range(2_000, 2_700)
    retained_ids = {
        doc_id
        for doc_id, _ in collect_rows(
            drop_toxic(make_corpus_df(spark, unseen_ids), model)
        )
    }
    assert sum(map(is_toxic, retained_ids)) <= 3
    assert sum(not is_toxic(doc_id) for doc_id in set(unseen_ids) - retained_ids) <= 3


def test_edge_case_and_very_long_texts_score_low(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(300_000, 1))]
    scores = [
        score
        for *_, score in collect_rows(
            score_toxicity(make_documents_df(spark, rows), model)
        )
    ]
    assert len(scores) == len(rows) and all(0 <= score < 0.3 for score in scores)


def test_training_on_bounded_sample_detects_unlabelled_toxic_texts(spark):
    config = TrainingConfig(max_positives=60, max_unlabelled=500, max_features=40)
    fitted_model = train(
        make_corpus_df(spark, range(7_000, 7_700, 7)),
        make_corpus_df(spark, range(700)),
        1 / 7,
        config,
    )
    flagged = fitted_model.scores(pa.array(map(text_of, range(700)))) >= 0.7
    assert len(fitted_model.features) <= 40
    assert np.mean(flagged == is_toxic(np.arange(700))) > 0.98


def test_scores_are_zero_without_positive_labels(spark):
    docs_df = make_corpus_df(spark, range(20))
    fitted_model = train_from_labels(
        docs_df, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    )
    assert {
        score for *_, score in collect_rows(score_toxicity(docs_df, fitted_model))
    } == {0.0}


def test_non_negative_risk_correction_prevents_divergence():
    # Each positive row has a unique feature, so the uncorrected risk would be unbounded below.
    is_positive = np.arange(200) < 20
    indices = np.arange(20)
    weights, bias = minimize_pu_risk(
        (indices, indices, np.ones(20)), 20, is_positive, 0.3, TrainingConfig()
    )
    assert (weights + bias).max() < 5


@pytest.mark.parametrize("boost", [0, 9], ids=["clean loss above zero", "below zero"])
def test_pu_risk_and_gradient_match_reference(boost):
    rng = np.random.default_rng(0)
    is_positive = np.arange(30) < 10
    prior = 0.3
    features = (
        rng.random((30, 4)) * (rng.random((30, 4)) < 0.5) + boost * is_positive[:, None]
    )

    def compute_losses(parameters):
        def mean_loss(rows, sign):
            return np.mean(
                [
                    math.log1p(
                        math.exp(-sign * (row @ parameters[:-1] + parameters[-1]))
                    )
                    for row in rows
                ]
            )

        toxic = features[is_positive]
        unlabelled = features[~is_positive]
        return prior * mean_loss(toxic, 1), mean_loss(
            unlabelled, -1
        ) - prior * mean_loss(toxic, -1)

    def compute_objective(parameters):
        return (
            -compute_losses(parameters)[1] if boost else sum(compute_losses(parameters))
        )

    toxic_loss, clean_loss = compute_losses(
        theta := np.array([0.5, 0.1, 0.0, 0.9, -1.0])
    )
    risk, gradient = pu_risk(
        (*np.nonzero(features), features[features > 0]), theta, is_positive, prior
    )
    assert (clean_loss < 0) == bool(boost) and risk == pytest.approx(
        toxic_loss + max(clean_loss, 0)
    )
    numerical_gradient = [
        (compute_objective(theta + step) - compute_objective(theta - step)) / 2e-5
        for step in 1e-5 * np.eye(5)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_trains_from_positive_labels_only(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", table)
        for table in ("documents", "labels")
    )
    holdout_filter = "crc32(string(doc_id)) % 3 = 1"
    fitted_model = train_from_labels(
        docs_df.filter(f"NOT {holdout_filter}"), labels_df.filter("toxic = 1")
    )
    scored_df = score_toxicity(
        docs_df.filter(holdout_filter).join(labels_df, "doc_id"), fitted_model
    )
    flag_rates = dict(
        collect_rows(
            scored_df.selectExpr("toxic", "int(toxicity >= 0.7) AS flag")
            .groupBy("toxic")
            .avg("flag")
        )
    )
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01


def test_class_prior_cannot_flag_all_texts_as_toxic(spark, caplog):
    docs_df = make_corpus_df(spark, range(60))
    with pytest.raises(ValueError, match="below 1"):
        train(docs_df, docs_df, prior=1)
    assert (
        drop_toxic(docs_df, train(docs_df, docs_df)).count() == 60
        and "none is flagged" in caplog.text
    )
