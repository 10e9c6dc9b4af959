"""Tests for the side tables that queries write in addition to the rows they return."""

import pytest

from namelink.plans import cleaning, files, naming, streams
from namelink.sources.csv_files import read_csv
from namelink.sources.tables import read_table
from tests.brute_force import text
from tests.brute_force.files import staged_rows
from tests.support import assert_df_rows


def test_scans_report_unreadable_files(spark, store, awkward_dir, expected):
    files.csv_scan(spark, awkward_dir, store)
    files.xlsx_scan(spark, awkward_dir, store)
    expected_rows = [
        (file.file_id, file.path)
        for file in expected.files
        if file.status == "unreadable"
    ]
    assert expected_rows
    assert_df_rows(
        store.read("unreadable_files")
        .filter("problem <> ''")
        .select("file_id", "path"),
        expected_rows,
    )


def test_stream_records_rejected_files(spark, store, awkward_dir, expected):
    streams.stream_stage_files(spark, awkward_dir, store)
    expected_rows = [
        (file.file_id, file.status)
        for file in expected.files
        if file.status not in ("staged", "name_taken")
    ]
    assert expected_rows
    assert_df_rows(
        store.read("refused_files").select("file_id", "status"), expected_rows
    )


def test_stage_and_match_files_stores_valid_records(
    spark, store, awkward_dir, expected
):
    files.stage_and_match_files(spark, awkward_dir, store)
    expected_by_key = {}
    for file in expected.staged:
        for _, raw_id, _, name, _ in staged_rows(file):
            if (record_id := text.parse_id(raw_id)[0]) is not None:
                expected_by_key.setdefault(
                    (file.file_id, record_id),
                    (file.file_id, record_id, text.clean(name) or None),
                )
    assert_df_rows(
        store.read("staged_records").select("file_id", "i", "normalized_name"),
        expected_by_key.values(),
    )


def test_pooled_records_are_stored_with_customer(spark, store, awkward_dir, expected):
    files.match_across_deliveries(spark, awkward_dir, store)
    customer_by_file = {file.file_id: file.customer for file in expected.files}
    expected_rows = [
        (customer_by_file[row[4]], *row[:2])
        for row in expected.merge_redelivered_files()
        if row[6]
    ]
    assert_df_rows(
        store.read("pooled_records").select("customer", "path", "i"), expected_rows
    )


def test_every_match_is_exported_with_suggested_name(
    spark, store, awkward_dir, expected
):
    naming.match_and_name_suppliers(spark, awkward_dir, store)
    suggestion_by_pair = {
        row[:2]: row[-1] for row in expected.match_and_name_suppliers()
    }
    exported_df = read_csv(spark, *store.folders("named_results_supplier_records"))
    expected_rows = [
        (str(pair[0]), str(pair[1]), suggestion_by_pair[pair[2:4]])
        for pair in expected.match_suppliers()
    ]
    assert_df_rows(
        exported_df.select("source_id", "matched_id", "suggested_new_name"),
        expected_rows,
    )


@pytest.mark.parametrize(
    "query", [cleaning.backfill_normalized, cleaning.apply_name_updates]
)
def test_stored_records_have_no_helper_columns(
    spark, store, awkward_dir, expected, query
):
    query(spark, awkward_dir, store)
    stored_df = store.read("supplier_records")
    assert (
        stored_df.columns == read_table(spark, awkward_dir, "supplier_records").columns
    )
    expected_rows = [(i, name) for i, _, name, _ in getattr(expected, query.__name__)()]
    assert_df_rows(stored_df.select("i", "normalized_name"), expected_rows)
