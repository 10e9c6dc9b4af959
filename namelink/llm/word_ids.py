"""Encode a corpus as word ids, in blocks of whole documents sized to fit one task.

Text is split on ASCII whitespace, with A to Z lowercased. ``END_TOKEN`` is appended to every text.
Words are keyed by a 77-bit hash, so even with ten billion words the chance of any collision is only 1 in 3,000.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, monotonically_increasing_id

from namelink.functions.runs import sizes_to_offsets
from namelink.llm import parcels
from namelink.llm.arrays import mix_hash
from namelink.llm.documents import text_slices, sanitize_text
from namelink.operators.ranking import with_row_index
from namelink.session import materialize, drop_scratch_tables, task_count

END_TOKEN = ""
UNKNOWN_ID = 0

_BLOCK_BYTES = 8 << 20
_WORDS_PER_SHARD = 500_000
# Bit width of each hash column in a word's key.
_WORD_KEY_BITS = {"hash": 49, "more_hash": 28}
_DOCUMENTS_SCHEMA = "documents array<struct<doc_id:bigint,training:boolean,n_tokens:bigint>>, tokens binary"


@dataclass(frozen=True)
class EncodedCorpus:
    """Encoded ``blocks`` (``block, documents, tokens, ids``) and their ``vocabulary`` (hashes, ``count, word_id``)."""

    blocks: DataFrame
    vocabulary: DataFrame


def encode_corpus(
    docs: DataFrame, training: Column | bool = True, vocabulary: DataFrame | None = None
) -> EncodedCorpus:
    """Encode all documents with ``vocabulary``, or with one built from every word in the ``training`` documents.

    Frequent words get the lowest ids, which take the fewest bytes. A null ``training`` value is treated as false.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce(lit(training), lit(False)), sanitize_text()
    )
    schema = f"{_DOCUMENTS_SCHEMA}, words binary, n_words long"
    tokenized = texts.toDF("doc_id", "training", "text").mapInArrow(
        _tokenize_into_blocks, schema
    )
    tokenized = materialize(
        tokenized.withColumn("block", monotonically_increasing_id())
    )
    # Words are deduplicated within each block, so even the most frequent word does not skew its shard.
    words = tokenized.select("block", "words")
    num_shards = task_count(
        docs.sparkSession,
        tokenized.agg(F.sum("n_words")).first()[0] or 0,
        _WORDS_PER_SHARD,
    )
    if vocabulary is None:
        vocabulary = _assign_word_ids(words, num_shards)

    def build_requests(block: pa.RecordBatch) -> pa.RecordBatch:
        return parcels.partition_rows(
            _read_word_counts(block)[:, : len(_WORD_KEY_BITS)],
            len(_WORD_KEY_BITS),
            num_shards,
            block["block"][0].as_py(),
        )

    def partition_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            parcels.partition_rows(
                np.column_stack(batch.columns), len(_WORD_KEY_BITS), num_shards
            )
            for batch in batches
        )

    lookup_table = vocabulary.select(*_WORD_KEY_BITS, "word_id").mapInArrow(
        partition_vocabulary, parcels.MESSAGE_SCHEMA
    )
    responses = materialize(
        parcels.lookup_values(
            parcels.emit_messages(words, build_requests),
            lookup_table,
            len(_WORD_KEY_BITS),
            1,
        )
    )

    def attach_word_ids(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ids = parcels.read_responses(
            _read_word_counts(block)[:, : len(_WORD_KEY_BITS)],
            block_responses,
            num_shards,
            1,
        )
        return block.select(["block", "documents", "tokens"]).append_column(
            "ids", parcels.pack(ids)
        )

    cogrouped = tokenized.groupBy("block").cogroup(responses.groupBy("shard"))
    blocks = materialize(
        cogrouped.applyInArrow(
            attach_word_ids, f"block long, {_DOCUMENTS_SCHEMA}, ids binary"
        )
    )
    drop_scratch_tables(tokenized, responses)
    return EncodedCorpus(blocks, vocabulary)


def decode_block_column(block: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Unpack a block's word ``ids``, or its ``tokens``, which are indices into ``ids``."""
    return parcels.unpack(block[column], 1)[:, 0]


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks whose tokens are dictionary-encoded against a block-local ``words`` list."""
    for batch in batches:
        for block_slice in text_slices(batch["text"], _BLOCK_BYTES):
            doc_ids, training, texts = batch[block_slice].columns
            tokenized = pa.chunked_array(
                _tokenize(texts[text_slice]) for text_slice in text_slices(texts)
            )
            lengths = pc.list_value_length(tokenized).to_numpy().astype(np.int64)
            encoded = pc.list_flatten(tokenized).combine_chunks().dictionary_encode()
            tokens = encoded.indices.to_numpy()
            training_tokens = tokens[
                np.repeat(training.to_numpy(zero_copy_only=False), lengths)
            ]
            words = np.column_stack(
                [
                    *_keys(encoded.dictionary),
                    np.bincount(training_tokens, minlength=len(encoded.dictionary)),
                ]
            )
            documents = _to_single_list_array(
                {"doc_id": doc_ids, "training": training, "n_tokens": lengths}
            )
            packed = {
                "tokens": parcels.pack(tokens[:, None]),
                "words": parcels.pack(words),
            }
            yield pa.record_batch(
                {"documents": documents, **packed, "n_words": [len(words)]}
            )


def _keys(words: pa.Array) -> list[np.ndarray]:
    """Compute two tabulation hashes per word: the sum and the XOR of a pseudorandom value per (position, byte)."""
    sizes = pc.binary_length(words).to_numpy()
    offsets = sizes_to_offsets(sizes)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8, sizes.sum())
    byte_hashes = mix_hash(
        ((np.arange(1, len(data) + 1) - offsets[:-1].repeat(sizes)) << 8 | data).view(
            np.uint64
        )
    )
    hashes = [
        ufunc.reduceat(np.pad(byte_hashes, (0, 1)), offsets[:-1])
        for ufunc in (np.add, np.bitwise_xor)
    ]
    return [
        (values >> (64 - bits)).view(np.int64) * (sizes > 0)
        for values, bits in zip(hashes, _WORD_KEY_BITS.values())
    ]


def _read_word_counts(
    block: pa.Table | pa.RecordBatch, column: str = "words"
) -> np.ndarray:
    """Unpack ``column`` into rows of word key and count."""
    return parcels.unpack(block[column], len(_WORD_KEY_BITS) + 1)


def _assign_word_ids(words: DataFrame, num_shards: int) -> DataFrame:
    def partition_training_words(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = _read_word_counts(block)
        return parcels.partition_rows(
            rows[rows[:, -1] > 0], len(_WORD_KEY_BITS), num_shards
        )

    def sum_counts(shard: pa.Table) -> pa.Table:
        return pa.table(
            list(
                parcels.sum_by_key(
                    _read_word_counts(shard, "rows"), len(_WORD_KEY_BITS)
                ).T
            ),
            [*_WORD_KEY_BITS, "count"],
        )

    schema = ", ".join(f"{column} long" for column in [*_WORD_KEY_BITS, "count"])
    counts = materialize(
        parcels.emit_messages(words, partition_training_words)
        .groupBy("shard")
        .applyInArrow(sum_counts, schema)
    )
    indexed = with_row_index(counts, [desc("count"), *_WORD_KEY_BITS], "word_id")
    drop_scratch_tables(counts)
    return indexed.withColumn("word_id", col("word_id") + UNKNOWN_ID + 1)


def _tokenize(texts: pa.Array) -> pa.Array:
    """Lowercase and split texts on whitespace. The appended space yields an empty last token, ``END_TOKEN``."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.utf8())), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _to_single_list_array(fields: dict) -> pa.Array:
    items = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays([0, len(items)], items)
