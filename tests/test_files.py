"""Tests for reading and staging files. All file contents, including corrupt ones, are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namelink.jobs import staging
from namelink.sources.csv_files import iter_csv_rows, read_csv, read_export, write_csv
from namelink.sources.deliveries import read_deliveries
from namelink.sources.tables import read_table
from namelink.sources.workbooks import read_workbook_rows
from tests import awkward
from tests.support import assert_df_rows

FIXED_TIME = datetime(2022, 1, 1, 12, tzinfo=UTC)
CELLS = st.text('ab ,"\\\r\né', max_size=5)


@pytest.fixture
def deliveries(spark, awkward_dir):
    return read_table(spark, awkward_dir, "landing_files")


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(CELLS, CELLS, CELLS), max_size=5),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    st.sampled_from(["utf-8", "utf-8-sig", "utf-16", "windows-1252"]),
)
def test_delivered_csv_round_trips(rows, quoting, encoding):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert list(iter_csv_rows(buffer.getvalue().encode(encoding), encoding)) == [
        [cell or None for cell in row] for row in rows
    ]


def test_parses_stray_quotes_and_carriage_returns_as_literals():
    assert list(iter_csv_rows(b'a,b\n27" wide,x\ry\n""\n', "utf-8")) == [
        ["a", "b"],
        ['27" wide', "x\ry"],
        [None],
    ]


def test_export_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(5)
    cells = [
        "NA",
        "null",
        "#x",
        '""',
        *[
            "".join(rng.choices('a ,"\\\r\n\t\0é😀\ufeff', k=rng.randint(1, 5)))
            for _ in range(3000)
        ],
    ]
    rows = list(zip(cells, [None, *cells], reversed(cells)))
    write_csv(
        spark.createDataFrame(rows, "a string, b string, c string"), tmp_path / "export"
    )
    assert_df_rows(read_csv(spark, tmp_path / "export"), rows)
    assert_df_rows(read_export(spark, tmp_path / "export"), rows)


def test_workbook_handles_missing_cell_refs_sparse_columns_formulas_and_phonetic_hints():
    row_xml = '<row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>x</v></c><c r="AB1" t="b"><v>1</v></c><c r="AC1"/></row>'
    content = awkward.build_workbook_from_xml(
        row_xml, "<si><t>東京</t><rPh><t>トウキョウ</t></rPh></si>"
    )
    assert list(read_workbook_rows(content)) == [["東京", "x", *[None] * 25, "1"]]


def test_corrupt_workbook_raises_only_value_error():
    workbook = awkward.build_workbook([["a", "b"], [1, "c"]], shared=True)
    rng = random.Random(6)
    error_count = 0
    for _ in range(2000):
        offset = rng.randrange(len(workbook))
        try:
            list(
                read_workbook_rows(
                    workbook[:offset] + rng.randbytes(2) + workbook[offset + 2 :]
                )
            )
        except ValueError:
            error_count += 1
    assert error_count > 1000


def test_stages_local_files_with_all_columns(spark, store, tmp_path):
    lines = [f"{row_no:05},Plimko,NA,{row_no}" for row_no in range(4500)]
    (tmp_path / "payees.csv").write_text(
        "\n".join(["No,Name,Unit, Net.Total ", *lines])
    )
    for _ in range(2):
        staging.stage_deliveries(
            store,
            read_deliveries(
                spark,
                tmp_path / "*.csv",
                "acme",
                "cards",
                "No",
                "Unit",
                "Name",
                FIXED_TIME,
            ),
        )
    staged_df = staging.read_staged_table(store, "acme_cards_source_20220101_120000")
    assert staged_df.columns == ["i", "supplier_name", "source", "_net._total"]
    assert_df_rows(staged_df, [line.split(",") for line in lines])


def test_staged_table_keeps_name_when_lower_file_id_arrives_late(store, deliveries):
    staging.stage_deliveries(store, deliveries.filter("file_id = 1"))
    staged_df = staging.stage_deliveries(
        store, deliveries.filter("file_id IN (0, 1, 13)")
    )
    assert_df_rows(staged_df.select("file_id").distinct(), [(1,)])
    expected_rows = [
        (0, "name_taken", None),
        (1, "staged", None),
        (13, "unreadable", "a quote is left open"),
    ]
    assert_df_rows(
        store.read(staging.MANIFEST).select("file_id", "status", "problem"),
        expected_rows,
    )


def test_stages_dataframe_and_rejects_name_conflict_or_missing_column(spark, store):
    df = spark.createDataFrame(
        [(7, "Cards", "Plimko", 1.5)], ["No", "Unit", "Name", "NetTotal"]
    )
    table_name = staging.stage_table(
        store, df, "acme", "cards", "No", "Unit", "Name", FIXED_TIME
    )
    assert store.read(table_name).first().asDict() == {
        "i": "7",
        "source": "Cards",
        "supplier_name": "Plimko",
        "net_total": "1.5",
    }
    for name_column, reason in (("Name", "name_taken"), ("name", "missing_column")):
        with pytest.raises(ValueError, match=reason):
            staging.stage_table(
                store, df, "acme", "cards", "No", "Unit", name_column, FIXED_TIME
            )


def test_match_deliveries_is_idempotent_and_quarantines_invalid_ids(
    store, deliveries, expected
):
    staging.match_deliveries(store, deliveries.filter("file_id < 4"))
    assert_df_rows(
        staging.match_deliveries(store, deliveries).drop("id"),
        expected.stage_and_match_files(),
    )
    quarantined_df = (
        store.read(staging.QUARANTINED_ROWS)
        .filter("file_id = 0")
        .select("i", "id_problem")
    )
    assert_df_rows(
        quarantined_df,
        [
            ("010", "repeated"),
            ("10", "repeated"),
            (None, "missing"),
            ("ABC", "not_integer"),
        ],
    )


def test_late_arriving_version_does_not_overwrite_newer_rows(
    store, deliveries, expected
):
    staging.merge_deliveries(store, deliveries.filter("file_id NOT IN (2, 3)"))
    assert_df_rows(
        staging.merge_deliveries(store, deliveries.filter("file_id IN (0, 2, 3)")),
        expected.merge_redelivered_files(),
    )
    assert_df_rows(
        store.read(staging.ROWS_WITHOUT_ID).select("file_id", "row_no"),
        [(0, 4), (3, 4), (5, 4), (6, 3), (7, 3)],
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_duplicate_upload_merge_is_order_independent(
    store, deliveries, expected, order
):
    staging.merge_deliveries(store, deliveries.filter(f"file_id <> {order[1]}"))
    merged_df = staging.merge_deliveries(
        store, deliveries.filter(f"file_id = {order[1]}")
    )
    assert_df_rows(merged_df, expected.merge_redelivered_files())


def test_pooled_match_rerun_preserves_validation_status(store, deliveries, expected):
    initial_df = staging.match_pooled_deliveries(store, deliveries)
    store.replace(
        staging.POOLED_RESULTS,
        initial_df.replace("pending", "approved", "validation_status"),
    )
    expected_rows = [
        (*pair[:-1], "approved") for pair in expected.match_across_deliveries()
    ]
    assert_df_rows(staging.match_pooled_deliveries(store, deliveries), expected_rows)
