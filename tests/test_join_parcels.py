"""Similarity join keys are shuffled as compressed batches."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from namelink.operators import parcels
from namelink.operators.similarity import similar_pairs
from tests.support import assert_rows_equal
from tests.test_similarity import make_names_df

ROWS = {
    "key": [5, None, -(2**63), 5, 0, 7],
    "ways": pa.array([1, 2, None, 0, -3, 1], pa.int32()),
    "is_right": [True, False, None, True, False, False],
    "name": ["kolm", "", None, "𠂔 é\0", "kolm", "a" * 70_000],
    "window": [None, b"", b"\xff\0", None, b"abc", b"abc"],
    "words": pa.nulls(6, pa.string()),
}


def to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize("tasks", [[0] * 6, [3, 0, 3, 1, 0, 3], range(6)])
def test_pack_and_unpack_round_trip_rows_per_task(tasks):
    rows = pa.table(ROWS)
    rows_with_task = rows.append_column("task", pa.array(tasks, pa.int32()))
    packed = pa.table(
        parcels.pack(
            pa.concat_tables([rows_with_task[:2], rows_with_task[2:]]),
            ["key", "window"],
        )
    )
    assert packed["task"].to_pylist() == sorted(set(tasks))
    for index, task in enumerate(packed["task"].to_pylist()):
        task_rows = rows.filter([task_id == task for task_id in tasks])
        assert_rows_equal(
            to_tuples(parcels.unpack(packed.take([index, index]), rows.schema)),
            to_tuples(task_rows) * 2,
        )


def test_coalesce_batches_respects_byte_limit(monkeypatch):
    batch = pa.record_batch({"key": range(100)})
    monkeypatch.setattr(parcels, "_BYTES_PER_LOAD", 3 * batch.nbytes)
    assert [
        len(chunk) for chunk in parcels._coalesce_batches([batch] * 7 + [batch[:0]])
    ] == [300, 300, 100]
    assert not list(parcels._coalesce_batches([batch[:0]]))


def test_join_shuffles_few_batches_and_under_30_bytes_per_key(spark, monkeypatch):
    rng = random.Random(1)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    names = {
        " ".join("".join(rng.choices(syllables, k=4)) for _ in range(2))
        for _ in range(2_000)
    }
    names_df = make_names_df(spark, sorted(names))
    shuffled_dfs = []
    original_repartition = type(names_df).repartitionById
    monkeypatch.setattr(
        type(names_df),
        "repartitionById",
        lambda df, *args: shuffled_dfs.append(df) or original_repartition(df, *args),
    )
    similar_pairs(names_df)
    row_bytes = sum(
        octet_length(col(column).cast("string")) for column in shuffled_dfs[0].columns
    )
    row_count, total_bytes = shuffled_dfs[0].agg(count("*"), F.sum(row_bytes)).first()
    assert 0 < row_count < 100 and total_bytes < 30 * sum(
        len(name) + 1 for name in names
    )
