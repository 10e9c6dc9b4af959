"""Run each stream over three input batches, deleting the second batch's commit to force a replay."""

import pyarrow.parquet as pq
import pytest

from namelink.functions import sketches
from namelink.plans import streams
from namelink.sources.store import Store
from tests import awkward
from tests.support import assert_df_rows


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_stage_files, "landing_files"),
        (streams.stream_match_names, "supplier_records"),
        (streams.stream_approved_lookup, "supplier_records"),
        (streams.stream_name_updates, "name_updates"),
        (streams.stream_load_progress, "supplier_records"),
    ],
)
def test_result_is_unaffected_by_batching_and_replay(
    spark, tmp_path, awkward_dir, expected, query, table
):
    data_dir = tmp_path / "data"
    store_root = tmp_path / "store"
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    awkward.write_tables(
        data_dir,
        {name: rows for name, rows in awkward.tables().items() if name != table},
    )
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")

    for batch_id in range(3):
        pq.write_table(
            rows[batch_id::3], data_dir / f"{table}.parquet" / f"{batch_id}.parquet"
        )
        result_df = query(spark, str(data_dir), Store(spark, store_root))
        if batch_id == 1:
            # Simulate a crash after the batch is written but before it is committed.
            commit_files = list(store_root.glob("_streams/*/commits/*1*"))
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    assert_df_rows(result_df, getattr(expected, query.__name__)())


def test_later_batch_computes_sketches_only_for_new_names(
    spark, store, tmp_path, monkeypatch
):
    log_path = tmp_path / "sketched"
    original_sketch = sketches._sketch

    def logging_sketch(names, word_lists, sort_lengths):
        with open(log_path, "a") as file:
            file.writelines(f"{name}\n" for name in names.to_pylist())
        return original_sketch(names, word_lists, sort_lengths)

    logging_sketch.__annotations__ = original_sketch.__annotations__
    monkeypatch.setattr(sketches, "_sketch", logging_sketch)
    for names in (
        ["plimko printing", *[f"drevni {letter * 9}" for letter in "abcdefghij"]],
        ["plimko printng"],
    ):
        log_path.write_text("")
        batch_df = spark.createDataFrame(
            enumerate(names), "i bigint, supplier_name string"
        )
        batch_df.write.parquet(str(tmp_path / "supplier_records.parquet"), "append")
        pairs_df = streams.stream_match_names(spark, str(tmp_path), store)
    assert log_path.read_text() == "plimko printng\n"
    assert_df_rows(pairs_df.drop("score"), [("plimko printing", "plimko printng")])
