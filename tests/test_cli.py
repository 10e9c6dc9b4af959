import json

import pytest

from namelink.cli import main
from namelink.sources.csv_files import read_csv
from tests.support import assert_df_rows


def run(capsys, *args):
    """Run a CLI command and return its parsed JSON Lines output."""
    main([str(arg) for arg in args])
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_stage_match_export_and_name_end_to_end(spark, store, tmp_path, capsys):
    (tmp_path / "payees.csv").write_text(
        "No,Unit,Name\n10,Cards,Plimko Printing LLC\n9,Wire,Plimko Printing\n11,Wire,Drevni\n"
    )
    column_args = [
        "--id-column",
        "No",
        "--source-column",
        "Unit",
        "--name-column",
        "Name",
    ]
    (staged,) = run(
        capsys,
        "stage",
        tmp_path / "payees.csv",
        "--store",
        store.root,
        "--customer",
        "acme",
        "--project",
        "cards",
        *column_args,
    )
    assert (staged["status"], staged["row_count"]) == ("staged", 3)

    (counts,) = run(capsys, "match", staged["table_name"], "--store", store.root)
    assert (
        counts["match_count"],
        counts["unmatched_records"],
        counts["last_processed_id"],
    ) == (1, 1, 11)

    run(
        capsys,
        "export",
        staged["table_name"],
        tmp_path / "view",
        "--store",
        store.root,
        "--with-matches",
    )
    view_df = read_csv(spark, tmp_path / "view").select("i", "matched_string")
    assert_df_rows(view_df, [("9", "plimko printing llc"), ("10", None), ("11", None)])

    run(
        capsys,
        "export",
        f"results_{staged['table_name']}",
        tmp_path / "pairs",
        "--store",
        store.root,
    )
    run(capsys, "name", tmp_path / "pairs", tmp_path / "named")
    assert_df_rows(
        read_csv(spark, tmp_path / "named").select(
            "source_id", "matched_id", "suggested_new_name"
        ),
        [("9", "10", "plimko printing")],
    )


def test_stage_and_match_over_jdbc(spark, store, tmp_path, capsys):
    (tmp_path / "payees.csv").write_text(
        "i,source,supplier_name\n1,a,Plimko\n2,a,PLIMKO\n3,a,plimko\n"
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    options = [
        "--customer",
        "acme",
        "--project",
        "cards",
        "--clock",
        "2022-01-01T13:00:00+01:00",
    ]
    run(
        capsys,
        "stage",
        tmp_path / "payees.csv",
        "--store",
        store.root,
        "--url",
        url,
        *options,
    )
    (counts,) = run(
        capsys,
        "match-database",
        url,
        "acme_cards_source_20220101_120000",
        "--batch-size",
        2,
    )
    assert (counts["match_count"], counts["unmatched_records"]) == (1, 1)


def test_stage_uses_fallback_encoding(spark, store, tmp_path, capsys):
    (tmp_path / "payees.csv").write_text(
        "i,source,supplier_name\n1,a,Плимко\n", "koi8-r"
    )
    options = [
        "--customer",
        "acme",
        "--project",
        "cards",
        "--fallback-encoding",
        "koi8-r",
    ]
    run(capsys, "stage", tmp_path / "payees.csv", "--store", store.root, *options)
    assert_df_rows(store.read("staged_rows").select("supplier_name"), [("Плимко",)])


def test_use_model_requires_endpoint(spark, tmp_path, capsys):
    with pytest.raises(ValueError, match="spark.namelink.model.url"):
        run(capsys, "name", tmp_path / "pairs", tmp_path / "named", "--use-model")


def test_match_processes_parquet_input_in_batches(
    spark, store, awkward_dir, expected, capsys
):
    input_path = f"{awkward_dir}/supplier_records.parquet"
    (counts,) = run(
        capsys,
        "match",
        "lines",
        "--store",
        store.root,
        "--input",
        input_path,
        "--batch-size",
        100,
    )
    assert counts["match_count"] == len(expected.match_suppliers_batched(100))


def test_match_restarts_unless_resume_is_set(
    spark, store, awkward_dir, expected, capsys
):
    command = [
        "match",
        "lines",
        "--store",
        store.root,
        "--input",
        f"{awkward_dir}/supplier_records.parquet",
    ]
    run(capsys, *command)
    (counts,) = run(capsys, *command, "--threshold", 92.5)
    assert counts["match_count"] == sum(
        pair[4] >= 92.5 for pair in expected.match_suppliers()
    )
    with pytest.raises(ValueError, match="reset"):
        run(capsys, *command, "--resume")
    obsolete_entry = {"table": "lines", "path": f"{store.root}/lines/00000001-full"}
    assert obsolete_entry in run(capsys, "obsolete", "lines", "--store", store.root)


def test_standardize_exports_files_with_canonical_names(spark, store, tmp_path, capsys):
    (tmp_path / "payees.csv").write_text(
        "i,source,supplier_name\n1,a,Plimko Print LLC\n2,a,PLIMKO PRINT\n"
    )
    options = ["--customer", "acme", "--project", "cards"]
    entry, export_info = run(
        capsys, "standardize", tmp_path / "payees.csv", "--store", store.root, *options
    )
    exported_df = read_csv(spark, f"{export_info['output']}/file_id={entry['file_id']}")
    assert_df_rows(
        exported_df.select("i", "canonical_name"),
        [("1", "plimko print"), ("2", "plimko print")],
    )
