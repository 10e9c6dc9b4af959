"""Tests for per-checkpoint record counts, with both short and long checkpoint logs."""

import random

import pytest
from pyspark.sql.functions import timestamp_micros

from namelink.operators.progress import checkpoint_progress
from tests.support import assert_df_rows


def reference_progress(records, checkpoints):
    pending_count = sum(name is None for _, name, _ in records)
    for checkpoint_id, cursor, saved_at in checkpoints:
        covered_load_times = [
            loaded_at
            for i, _, loaded_at in records
            if None not in (i, cursor) and i <= cursor
        ]
        late_count = sum(
            None not in (loaded_at, saved_at) and loaded_at > saved_at
            for loaded_at in covered_load_times
        )
        percent = 100 * len(covered_load_times) / len(records) if records else None
        yield checkpoint_id, cursor, len(records), len(
            covered_load_times
        ), percent, pending_count, late_count


def run_checkpoint_progress(spark, records, checkpoints):
    records_df = spark.createDataFrame(
        records, "i long, normalized_name string, loaded_at long"
    )
    checkpoints_df = spark.createDataFrame(
        checkpoints, "id long, last_processed_id long, saved_at long"
    )
    return checkpoint_progress(
        records_df.withColumn("loaded_at", timestamp_micros("loaded_at")),
        checkpoints_df.withColumn("saved_at", timestamp_micros("saved_at")),
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    ("n_records", "n_checkpoints"),
    [(800, 20), (800, 256), (800, 1_100), (0, 101), (800, 0)],
)
def test_counts_match_reference_with_ties_nulls_and_duplicates(
    spark, n_records, n_checkpoints
):
    rng = random.Random(n_checkpoints)
    ids = [None, 2**40, *range(-20, 200)]
    timestamps = [None, None, *[7] * 15, *range(-10, 20)]
    records = [
        (rng.choice(ids), rng.choice([None, "", "kap"]), rng.choice(timestamps))
        for _ in range(n_records)
    ]
    checkpoints = [
        (checkpoint_id, rng.choice(ids), rng.choice(timestamps))
        for checkpoint_id in range(n_checkpoints)
    ]
    checkpoints = [(-1, None, 3), (-2, 50, 3), (-2, 50, 3), *checkpoints][
        :n_checkpoints
    ]
    actual_df = run_checkpoint_progress(spark, records, checkpoints)
    assert_df_rows(actual_df, reference_progress(records, checkpoints))
    assert actual_df.dtypes == run_checkpoint_progress(spark, [], []).dtypes
