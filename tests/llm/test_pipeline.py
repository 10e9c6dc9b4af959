"""End-to-end pipeline tests on a corpus with injected cases. The toxic texts and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import is_toxic, text_of
from tests.support import assert_df_rows, assert_rows_equal

ITEM = generate_text(30, "item")
ARTICLE = generate_text(5_000, "article")


def write_data_dir(spark, data_dir, rows, labels):
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).selectExpr(
            "*", "CAST(length(text) AS long) AS n_chars"
        )
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs.columns


@pytest.mark.usefixtures("ranks")
def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rows = [(i, text_of(i)) for i in range(700)]
    injected_rows = [
        (1_000, ARTICLE),
        (1_001, replace_words(ARTICLE, 99)),
        (1_002, ARTICLE.upper()),
        (1_003, f"{generate_text(100, 'before')} {ITEM} {generate_text(100, 'after')}"),
        (1_004, "Write to ann@example.com today"),
    ]
    columns = write_data_dir(
        spark,
        tmp_path,
        rows + injected_rows + EDGE_CASE_ROWS,
        [(i, 1) for i, _ in rows if is_toxic(i)],
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()

    distinct_edge_case_rows = [
        EDGE_CASE_ROWS[0],
        *[row for row in set(EDGE_CASE_ROWS) if (row[1] or "").strip()],
    ]
    clean_rows = [row for row in rows if not is_toxic(row[0])] + [
        injected_rows[0],
        (1_004, "Write to <EMAIL> today"),
    ]
    assert result.column_names == [*columns, "token_ids", "n_tokens", "round_trips"]
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in result.to_pylist()],
        clean_rows + distinct_edge_case_rows,
    )
    for row in result.to_pylist():
        assert row["round_trips"] and (row["n_chars"] or 0) == len(row["text"] or "")
        assert all(row[column] == column for column in columns[3:])


@pytest.mark.usefixtures("ranks")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_data_dir(spark, tmp_path, [], [])
    assert_df_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
