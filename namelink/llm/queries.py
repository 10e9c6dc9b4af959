"""Predefined reports over the corpus tables in a data directory, each a function of ``(spark, data_dir)``.

They read ``documents`` (``doc_id, text``), ``labels`` (``doc_id, toxic``) and ``benchmark`` (``item_id, text``).
Each returns one row per document, with digests in place of large values so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from namelink.llm import (
    bpe,
    decontamination,
    language_model,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
)
from namelink.llm.jaccard import cluster_similar_documents
from namelink.llm.substring_dedup import remove_repeats
from namelink.llm.token_alignment import (
    TokenizerPair,
    count_links,
    with_alignment_stats,
    tokenize_both,
)
from namelink.llm.token_codecs import load_codec
from namelink.session import materialize, repartition_if_small
from namelink.sources.tables import read_table


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer(bpe.read_ranks(folder=tokenizer_dir))
    decoded = bpe.decode_documents(
        bpe.encode_documents(_read_documents(spark, data_dir), tokenizer), tokenizer
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages duplicated from earlier documents, and report what was removed."""
    deduplicated = remove_repeats(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        (col("n_removed_words") > 0).alias("has_repeats"),
        *deduplicated.columns[1:],
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII ``spans`` as ``kind:start:end``, with counts and a digest for the core PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    return pii.detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity, excluding the texts and labels of a ``held_out`` third from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = toxicity.train_from_labels(
        docs.filter(~held_out), read_table(spark, data_dir, "labels")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ``contaminated`` documents and list the benchmark items that leaked into each."""
    with_leaks = decontamination.find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return with_leaks.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a model trained without a ``held_out`` 10%, and a unigram baseline."""
    return language_model.score_documents(
        _read_documents(spark, data_dir), training=~_in_fold(0, 10)
    ).select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("baseline_score").alias("base_score"),
        "score",
        "perplexity",
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot by key, along with its ``grown_shard`` if one more shard were added."""
    text = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, sharding.equal_shard_weights(shards))
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.equal_shard_weights(shards + 1)),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    clustered = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and ``kept`` flag, using bands calibrated on the corpus."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = _read_documents(spark, data_dir)
    evaluated = quality.judge_quality(docs, quality.calibrate(docs))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and report how frequent its links are in the corpus."""
    tokenizers = TokenizerPair(
        *[
            load_codec(name, tokenizer_dir)
            for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
        ]
    )
    tokens = materialize(
        tokenize_both(_read_documents(spark, data_dir), tokenizers).drop("text")
    )
    return with_alignment_stats(
        tokens, tokenizers, count_links(tokens, tokenizers)
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its connected component at 80% Jaccard similarity."""
    return cluster_similar_documents(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold`` of a deterministic split by id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
