"""Tests for the contract shared by all operators and for the built-in report queries."""

import hashlib
import zlib

import pytest
import tiktoken

from namelink.llm import (
    bpe,
    decontamination,
    pii,
    quality,
    queries,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from namelink.llm.language_model import SamplingConfig, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_pii import reference_core_spans
from tests.llm.test_simhash import get_min_doc_id, reference_clusters
from tests.support import assert_df_rows, collect_rows

REPORT_SCHEMAS = {
    queries.bpe_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.deduplicated_texts: "has_repeats:boolean,text:string,n_removed_words:bigint",
    queries.personal_data: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string",
    queries.toxicity_scores: "held_out:boolean,score:double,predicted:int",
    queries.benchmark_leaks: "contaminated:boolean,n_leaks:bigint",
    queries.language_model_scores: (
        "held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,score:double"
    ),
    queries.shard_assignments: "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    queries.simhash_groups: "fingerprint:string,component_id:bigint",
    queries.token_alignments: (
        "n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,count_sum:bigint,groups_sha256:string"
    ),
    queries.jaccard_groups: "n_shingles:bigint,component_id:bigint",
    queries.quality_verdicts: (
        "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
}
BYTE_TOKENIZER = bpe.Tokenizer({bytes([byte]): byte for byte in range(256)})
OPERATORS = {
    "encode": lambda docs: bpe.encode_documents(docs, BYTE_TOKENIZER),
    "decode": lambda docs: bpe.decode_documents(
        bpe.encode_documents(docs, BYTE_TOKENIZER), BYTE_TOKENIZER
    ),
    "find_leaks": lambda docs: decontamination.find_leaks(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "redact": pii.redact_personal_data,
    "judge": quality.judge_quality,
    "shard": lambda docs: sharding.assign_shards(docs, sharding.equal_shard_weights(3)),
    "drop_near_duplicates": simhash.drop_near_duplicates,
    "remove_repeats": substring_dedup.remove_repeats,
    "score_toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.train(docs, docs, 0.5)
    ),
}
OVERWRITTEN_COLUMNS = {
    "encode": "token_ids",
    "decode": "token_ids decoded",
    "find_leaks": "leaks",
    "redact": "pii",
    "judge": "kept ratio reason",
    "shard": "shard slot",
    "score_toxicity": "toxicity",
}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    schemas = {
        "documents": "doc_id long, text string",
        "labels": "doc_id long, toxic int",
    }
    for table, schema in (schemas | {"benchmark": "item_id long, text string"}).items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    return data_dir, collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_despite_name_conflicts(spark, name):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (1, generate_text(70, 1)), (2, generate_text(70, 1))],
        )
    )
    docs = docs.selectExpr("*", "'token_ids' AS token_ids")
    result = OPERATORS[name](docs).toArrow()
    assert result.column_names[: len(docs.columns)] == docs.columns
    assert len(set(result.column_names)) == result.num_columns
    for column in set(docs.columns) - {
        "doc_id",
        "text",
        *OVERWRITTEN_COLUMNS.get(name, "").split(),
    }:
        assert set(result[column].to_pylist()) == {column}


@pytest.mark.parametrize(
    "operator",
    [
        simhash.group_near_duplicates,
        lambda docs: score_documents(docs, True, SamplingConfig(burn_in=0, samples=1)),
    ],
)
def test_extra_columns_do_not_affect_operators_that_drop_them(spark, operator):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, generate_text(70, 1))])
    assert_df_rows(
        operator(with_conflicting_columns(docs)), collect_rows(operator(docs))
    )


@pytest.mark.parametrize(
    ("report", "fold"),
    [(queries.toxicity_scores, (1, 3)), (queries.language_model_scores, (0, 10))],
)
def test_held_out_split_is_determined_by_doc_id_hash(spark, sample, report, fold):
    data_dir, rows = sample
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0])
        for doc_id, _ in rows
    ]
    assert_df_rows(report(spark, data_dir).select("doc_id", "held_out"), expected)


@pytest.mark.parametrize("report", REPORT_SCHEMAS)
def test_empty_tables_return_empty_reports_with_expected_schema(
    spark, empty_dir, ranks, report
):
    result = report(spark, empty_dir)
    assert result.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{REPORT_SCHEMAS[report]}"
    )
    assert_df_rows(result, [])


def test_token_digests_match_tiktoken(spark, sample, ranks):
    data_dir, rows = sample
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = [
        (doc_id, text, reference_encoding.encode_ordinary(text))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert_df_rows(queries.bpe_round_trip(spark, data_dir), expected)


def test_pii_span_digests_match_reference(spark, sample):
    data_dir, rows = sample
    expected = [
        (
            i,
            digest(
                ",".join(
                    "{}:{}:{}".format(*span) for span in reference_core_spans(text)
                )
            ),
        )
        for i, text in rows
    ]
    assert_df_rows(
        queries.personal_data(spark, data_dir).select("doc_id", "base_sha256"), expected
    )


def test_simhash_report_formats_fingerprints_as_hex(spark, sample):
    data_dir, rows = sample
    clustered_rows = reference_clusters(rows)
    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(clustered_rows, cluster))
        for doc_id, fp, cluster in clustered_rows
    ]
    assert_df_rows(queries.simhash_groups(spark, data_dir), expected)


def test_shard_report_includes_text_sizes_and_checksums(spark, sample):
    data_dir, rows = sample
    assignments_df = queries.shard_assignments(spark, data_dir).filter(
        "grown_shard IN (shard, 16)"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_df_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
