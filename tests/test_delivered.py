"""Tests for name standardization, row history and column roles of delivered files. All files are synthetic."""

import csv
import random
from pathlib import Path

from namelink.jobs import delivered, staging
from namelink.jobs.learning import ROLE_MODEL, predict_column_roles
from namelink.plans.files import learn_column_roles
from tests.brute_force import files
from tests.brute_force.queries import ReferenceQueries
from tests.support import assert_df_rows, make_deliveries_df, collect_rows

HEADER = "i,source,supplier_name\n"


def read_exported_csvs(store):
    (folder,) = store.folders(delivered.STANDARDIZED_FILES)
    parts = Path(folder).glob("*/part-*")
    return {
        part.parent.name: list(csv.reader(part.read_bytes().decode().splitlines(True)))
        for part in parts
    }


def test_exports_latest_files_in_row_order_and_overwrites_on_rerun(spark, store):
    input_rows = [
        [f'"note"\r\n{row_no}', "Plimko Print", "", str(-row_no), "a"]
        for row_no in range(2_500)
    ]
    body = "".join(
        f'"""note""\r\n{row_no}",Plimko Print,,{-row_no},a\n' for row_no in range(2_500)
    )
    input_files = [
        ("a.csv", "My Note,supplier_name,,i,source\n" + body),
        ("b.csv", HEADER + "1,b,PLIMKO PRINTS\n2,b,7\n"),
    ]
    delivered.standardize(store, make_deliveries_df(spark, input_files))
    expected_a = [["My Note", "supplier_name", "", "i", "source", "canonical_name"]]
    expected_a += [[*row, "plimko print"] for row in input_rows]
    header = ["i", "source", "supplier_name", "canonical_name"]
    expected_b = [
        header,
        ["1", "b", "PLIMKO PRINTS", "plimko print"],
        ["2", "b", "7", ""],
    ]
    assert read_exported_csvs(store) == {
        "file_id=0": expected_a,
        "file_id=1": expected_b,
    }

    delivered.standardize(
        store,
        make_deliveries_df(
            spark, [*input_files, ("b.csv", HEADER), ("a.csv", "no,such,columns\n")]
        ),
    )
    assert read_exported_csvs(store) == {"file_id=0": expected_a, "file_id=2": [header]}
    assert_df_rows(
        store.read(staging.MANIFEST).filter("file_id = 3").select("status"),
        [("missing_column",)],
    )


def test_row_history_handles_late_and_replayed_versions(spark, store):
    bodies = [
        "1,a,Plimko\n2,a,Drevni\n,a,No id\n",
        "1,a,X\n1,a,Plimko\n",
        "1,a,Plimkoo\n2,a,Drevni\n",
        "1,,Plimkoo\n",
    ]
    deliveries_df = make_deliveries_df(
        spark, [("a.csv", HEADER + body) for body in bodies]
    )
    delivered.update_row_history(store, deliveries_df.filter("file_id <> 1"))
    history_df = delivered.update_row_history(
        store, deliveries_df.filter("file_id < 2")
    )
    assert_df_rows(
        history_df.select(
            "i", "from_file_id", "to_file_id", "opened_as", "closed_as", "name_score"
        ),
        [
            ("1", 0, 2, "added", "changed", None),
            ("1", 2, 3, "changed", "changed", 93.846154),
            ("1", 3, None, "changed", None, 100.0),
            ("2", 0, 1, "added", "removed", None),
            ("2", 2, 3, "added", "removed", None),
        ],
    )
    assert_df_rows(
        store.read(staging.ROWS_WITHOUT_ID).select("supplier_name"), [("No id",)]
    )


def test_column_role_model_generalizes_to_unseen_layout(spark, store, data_root):
    predictions = {
        file_id: rest
        for file_id, *rest in collect_rows(
            learn_column_roles(spark, f"{data_root}/sf0.01", store)
        )
    }
    delivered_files = ReferenceQueries(f"{data_root}/sf0.01").files
    first_ids = {}
    correct = []
    assert set(predictions) == {
        file.file_id for file in delivered_files if file.rows and len(file.header) >= 3
    }
    for file in delivered_files:
        is_held_out = first_ids.setdefault(file.path, file.file_id) % 3 == 0
        if file.file_id in predictions:
            (split, *positions), role_columns = predictions[file.file_id], [
                file.id_column,
                file.source_column,
                file.name_column,
            ]
            label = [
                file.header.index(column) + 1
                for column in dict.fromkeys(role_columns)
                if file.header.count(column) == 1
            ]
            assert split == (
                "unlabelled" if len(label) < 3 else "test" if is_held_out else "train"
            )
            assert len(set(positions) & set(range(1, len(file.header) + 1))) == 3
            correct += [positions == label] * (split == "test")
    assert (
        sum(correct) / len(correct)
        == store.read(f"{ROLE_MODEL}_accuracy").first().whole_accuracy
        >= 0.9
    )

    rng = random.Random(1)
    rows = [
        (
            str(500 + n),
            rng.choice(["Payables", "Travel Desk"]),
            f"Pl{'imko'[n % 4] * n} Tools",
        )
        for n in range(12)
    ]
    text = "Betrag,Firma,Nr,Stelle\n" + "".join(
        f"${i}.50,{name},{i},{source}\n" for i, source, name in rows
    )
    staged_df = staging.stage_deliveries(
        store,
        predict_column_roles(store, make_deliveries_df(spark, [("new.csv", text)])),
    )
    assert_df_rows(staged_df.select(*files.COLUMN_ROLES), rows)
