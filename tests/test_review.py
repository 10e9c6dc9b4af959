"""Tests for merging the decision log and for the models trained on it, which are evaluated on held-out pairs."""

from collections import Counter

import pytest

from namelink.jobs.learning import NAME_MODEL
from namelink.jobs.review import QUARANTINED_DECISIONS, merge_decisions
from namelink.operators.match_model import classify_matches
from namelink.plans.naming import learn_name_choice
from namelink.sources.tables import read_table
from tests.brute_force import text
from tests.brute_force.queries import ReferenceQueries, make_name_preference_key
from tests.support import assert_df_rows, collect_rows


@pytest.fixture(scope="module")
def generated(data_root):
    return ReferenceQueries(f"{data_root}/sf0.01")


def compute_roc_auc(scores, labels):
    positives, negatives = (
        [score for score, label in zip(scores, labels) if label == target]
        for target in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / len(positives) / len(negatives)


def test_merge_decisions_handles_overlapping_out_of_order_batches(
    spark, store, awkward_dir, expected
):
    decisions_df = read_table(spark, awkward_dir, "review_decisions")
    merge_decisions(store, decisions_df.filter("decision_id > 90"))
    assert_df_rows(
        merge_decisions(store, decisions_df.filter("decision_id < 130")),
        expected.merge_review_decisions(),
    )
    valid_count = sum(row[5] for row in expected.merge_review_decisions())
    assert (
        store.read(QUARANTINED_DECISIONS).count()
        == decisions_df.distinct().count() - valid_count
    )


def test_match_model_predicts_half_probability_for_single_class_labels(
    spark, awkward_dir
):
    decisions_df = read_table(spark, awkward_dir, "review_decisions").filter(
        "validation_status <> 'REJECTED'"
    )
    _, predictions_df = classify_matches(
        read_table(spark, awkward_dir, "supplier_records"), decisions_df
    )
    assert_df_rows(
        predictions_df.select("probability", "predicted").distinct(), [(0.5, True)]
    )


def test_name_model_is_at_least_as_accurate_as_rule_baseline(spark, store, generated):
    rows = [
        (
            row.row_no,
            *map(text.clean, (row.source_string, row.matched_string, row.new_name)),
        )
        for row in generated.exported
    ]
    conflicts_by_pair = text.group_by(
        [row for row in rows if row[1] and row[2] and row[1] != row[2]],
        lambda row: tuple(sorted(row[1:3])),
    )
    preference_key = make_name_preference_key([row[1:3] for row in rows])
    predictions = collect_rows(learn_name_choice(spark, generated.data_dir, store))
    counts = Counter()
    assert sorted(row[:2] for row in predictions) == sorted(conflicts_by_pair)
    for a, b, split, predicted in predictions:
        votes = Counter(row[3] for row in conflicts_by_pair[a, b])
        assert predicted in (a, b)
        assert split == (
            "unlabelled"
            if votes[a] == votes[b]
            else "train" if conflicts_by_pair[a, b][0][0] % 5 else "test"
        )
        if split == "test":
            label = max(a, b, key=votes.__getitem__)
            counts.update(
                pairs=1,
                model=predicted == label,
                rule=min(a, b, key=preference_key) == label,
            )
    assert counts["model"] >= counts["rule"]
    expected_metrics = (
        counts["pairs"],
        counts["model"] / counts["pairs"],
        counts["rule"] / counts["pairs"],
    )
    assert_df_rows(store.read(f"{NAME_MODEL}_accuracy"), [expected_metrics])
