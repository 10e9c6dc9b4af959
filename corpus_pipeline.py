"""Turn raw documents into training tokens: toxicity filtering, deduplication, decontamination, PII masking and BPE.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
Null and empty texts form a single duplicate group, so at most one of them reaches the output, with no tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from namelink.llm import bpe, decontamination, pii, simhash, toxicity
from namelink.llm.documents import row_struct, unpack, sanitize_text
from namelink.session import materialize, repartition_if_small, drop_scratch_tables
from namelink.sources.tables import read_table


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, prior: float | None = None
) -> DataFrame:
    """Train a classifier on the documents labeled toxic, and drop the documents it flags.

    ``prior`` is the fraction of toxic documents and is estimated if omitted. If there are too few toxic documents
    to estimate it, nothing is dropped. Texts are scored without truncation, duplicate rows are kept or dropped
    together, and null and empty texts get the lowest score.
    """
    model = toxicity.train_from_labels(
        docs, read_table(spark, sf_dir, "labels"), prior=prior
    )
    return toxicity.drop_toxic(repartition_if_small(docs, "doc_id"), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate group, and deduplicate identical rows."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a leaked benchmark item at any position. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in each text with placeholder tags and update ``n_chars``. Null texts remain null."""
    masked_df = pii.redact_personal_data(docs.select(row_struct(docs), "text"))
    updated_cols = [col("text")]
    if "n_chars" in docs.columns:
        updated_cols.append(
            when(size("pii") > 0, length("text"))
            .otherwise(col("row.n_chars"))
            .alias("n_chars")
        )
    return unpack(masked_df, struct(*updated_cols))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Texts are encoded without truncation, and null or empty texts have no tokens. Existing columns with these
    three names are overwritten; all others are preserved.
    """
    tokenizer = bpe.Tokenizer(bpe.read_ranks())
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs.select(row_struct(docs), "text"), tokenizer),
        tokenizer,
    )
    round_trips = (col("decoded") == sanitize_text().cast("binary")).alias(
        "round_trips"
    )
    return unpack(
        decoded_df,
        struct(
            "token_ids", size("token_ids").cast("long").alias("n_tokens"), round_trips
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            drop_scratch_tables(previous_df)
    return docs
