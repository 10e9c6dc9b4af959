"""Find near-duplicate documents by the Jaccard similarity of their word shingles, with no false negatives.

Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of shingles. A text
shorter than a shingle becomes a single shingle, and a text with no words has an empty set and matches nothing,
not even its exact duplicates. Texts and shingles are compared by their 64-bit hashes.

Exact duplicates share one set. Most texts have no near-duplicate and can be pruned using a sample of their shingles.
The remaining sets are passed to :mod:`namelink.llm.set_join`.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from namelink.functions.runs import sizes_to_offsets, expand_ranges, find_run_starts
from namelink.llm.arrays import RangeHashes
from namelink.llm.documents import join_results, map_texts, sanitize_text
from namelink.llm.set_join import SetJoinConfig, find_set_components, find_similar_sets
from namelink.operators.skew import skew_join
from namelink.session import materialize, drop_scratch_tables

SHINGLE_WORDS = 5

# Shingle sampling rate, as a multiple of the largest fraction of unique shingles that a text with a match can have.
_SAMPLE_MULTIPLIER = 1.5
# The sampled shingles are the largest shuffle, so they are split into passes to keep only one part on disk at a time.
_SAMPLE_PASSES = 2
_BLOOM_FILTER_WORDS = 1 << 19
# Polynomial hashes modulo 2 ** 64 collide on long structured words, such as Thue-Morse strings, for any base.
_LONG_WORD_LENGTH = 64


def shingle_set(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the hashes of the text's distinct shingles."""
    return map_texts(
        functools.partial(_compute_shingle_sets, shingle_words), "array<bigint>"
    )


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: SetJoinConfig = SetJoinConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, the set size ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the lowest ``doc_id`` in the row's connected component. The similarity threshold is
    inclusive. ``component_id`` is null only if every id in the component is null.
    """
    rows, texts, candidate_sets = _build_candidate_sets(docs, shingle_words, config)
    joined = texts.join(
        find_set_components(candidate_sets, config).toDF("id", "component"),
        "id",
        "left",
    )
    labelled = materialize(joined.withColumn("component", coalesce("component", "id")))
    drop_scratch_tables(candidate_sets)
    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("text_id").alias("component_id"))
    )
    clustered = join_results(
        rows,
        col("id"),
        materialize(
            skew_join(labelled, component_ids, "component").select("id", "component_id")
        ),
    )
    return clustered.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: SetJoinConfig = SetJoinConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct texts (``text_a <= text_b``, ``jaccard``) and a ``doc_id`` to ``text_id`` mapping.

    ``text_id`` is the lowest ``doc_id`` among a text's exact duplicates, which all match. It is null for texts with no words.
    """
    rows, texts, candidate_sets = _build_candidate_sets(docs, shingle_words, config)
    pairs = materialize(find_similar_sets(candidate_sets, config))
    for side in ("src", "dst"):
        pairs = skew_join(pairs, texts.toDF(side, f"{side}_text"), side)
    ordered_ids = least("src_text", "dst_text").alias("text_a"), greatest(
        "src_text", "dst_text"
    ).alias("text_b")
    return pairs.select(*ordered_ids, "jaccard"), join_results(
        rows, col("id"), texts
    ).select("doc_id", "text_id")


def _build_candidate_sets(
    docs: DataFrame, shingle_words: int, config: SetJoinConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows with their text hash ``id``, the distinct texts that have words, and the candidates' shingle sets.

    A text is pruned if its sampled shingles alone include more that are unique to it than the threshold allows.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    max_unique_percent = 100 - config.min_percent

    def sample_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = _compute_shingle_sets(shingle_words, texts)
        shingles = shingle_sets.values.to_numpy()
        sample_indices = np.flatnonzero(
            shingles.astype(np.uint8)
            <= 256 * _SAMPLE_MULTIPLIER * max_unique_percent / 100
        )
        samples = pa.ListArray.from_arrays(
            np.searchsorted(sample_indices, shingle_sets.offsets),
            shingles[sample_indices],
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.value_lengths(), samples], ["n_shingles", "watched"]
        )

    docs = docs.select(
        col("doc_id").cast("long"), xxhash64(sanitize_text()).alias("id"), "text"
    )
    sampled_df = docs.select(
        "doc_id",
        "id",
        map_texts(sample_shingles, "n_shingles long, watched array<bigint>").alias(
            "set"
        ),
    )
    sampled_df = materialize(sampled_df.select("doc_id", "id", "set.*"))
    rows = materialize(sampled_df.drop("watched"))
    unique_counts = [
        materialize(_count_unique_shingles(sampled_df, pass_index))
        for pass_index in range(_SAMPLE_PASSES)
    ]
    counts = functools.reduce(DataFrame.union, unique_counts).unionByName(
        rows, allowMissingColumns=True
    )
    aggregates = (
        F.min("doc_id").alias("text_id"),
        F.max("n_shingles").alias("size"),
        F.sum("count").alias("own"),
    )
    texts = materialize(
        counts.groupBy("id").agg(*aggregates).filter("size > 0").fillna({"own": 0})
    )
    drop_scratch_tables(sampled_df, *unique_counts)

    candidate_ids = materialize(
        texts.filter(100 * col("own") <= max_unique_percent * col("size")).select("id")
    )
    prefiltered = _bloom_filter_by_ids(docs.select("id", "text"), candidate_ids)
    candidates = prefiltered.dropDuplicates(["id"]).join(
        candidate_ids, "id", "left_semi"
    )
    candidate_sets = materialize(
        candidates.select("id", shingle_set(shingle_words).alias("elements"))
    )
    return rows, texts.select("id", "text_id"), candidate_sets


def _count_unique_shingles(sampled_df: DataFrame, pass_index: int) -> DataFrame:
    """Count the sampled shingles unique to each text, within the hash bucket ``pass_index``."""
    occurrences = sampled_df.select("id", explode("watched").alias("shingle"))
    bucket_df = occurrences.filter(pmod("shingle", lit(_SAMPLE_PASSES)) == pass_index)
    id_ranges = bucket_df.groupBy("shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("last")
    )
    return id_ranges.filter("id = last").groupBy("id").count()


def _bloom_filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose ``id`` may be in ``ids``, using a bounded-size Bloom filter to avoid shuffling ``rows``.

    The false positive rate rises beyond a few million ids, so this must be followed by an exact join.
    """
    word_index = pmod("id", lit(_BLOOM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int(id >>> {shift} & 63))" for shift in (40, 46, 52))
    )
    bloom_filter = broadcast(
        ids.groupBy(word_index.alias("word")).agg(bit_or(bitmask).alias("bits"))
    )
    return rows.join(
        bloom_filter,
        (word_index == col("word")) & (bitmask.bitwiseAND(col("bits")) == bitmask),
        "left_semi",
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # Add one so that NUL bytes affect the hash. This cannot overflow because UTF-8 never uses byte 255.
    hashes = RangeHashes(data + 1).between(starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG_WORD_LENGTH):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def _compute_shingle_sets(shingle_words: int, texts: pa.Array) -> pa.ListArray:
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *lowercased, b""]), np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    word_hashes = RangeHashes(_hash_words(data, starts, ends))
    word_bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in lowercased])
    )

    word_counts = np.diff(word_bounds)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    text_indices, shingle_starts = expand_ranges(word_bounds[:-1], shingle_counts)
    shingles = word_hashes.between(
        shingle_starts, shingle_starts + shingle_widths[text_indices]
    ).view(np.int64)
    for start, end in itertools.pairwise(sizes_to_offsets(shingle_counts)):
        shingles[start:end].sort()
    distinct = find_run_starts(text_indices, shingles)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[distinct], np.arange(len(texts) + 1)),
        shingles[distinct],
    )
