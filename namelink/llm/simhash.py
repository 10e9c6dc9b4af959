"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` agree in at least ``8 - d`` of their eight bytes. Each fingerprint
is indexed by its ``(position, byte)`` terms. The search counts the terms that two fingerprints share and
verifies only the pairs that reach that minimum.

A single global index would put 1/256 of the corpus in every posting list, so it is split into *shards* of
fingerprints with equal anchor bytes. Enough anchor choices are used that every matching pair shares a shard.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    when,
)

from namelink.functions.runs import expand_ranges, find_run_starts, slices_by_size
from namelink.llm.arrays import count_values
from namelink.llm.documents import join_results, document_key, map_texts, row_struct
from namelink.operators.graph import connected_components
from namelink.operators.skew import skew_join
from namelink.session import materialize, drop_scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Shards with more distinct fingerprints than this are split on additional anchor bytes.
SHARD_SIZE = 50_000

_SEED = 42
_BYTES = 8
_POSTINGS_PER_BATCH = 2_000_000


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return map_texts(fingerprint_batch, "long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, without shuffling the text.

    Documents within Hamming distance ``max_distance`` are linked, and ``component_id`` is the lowest
    ``doc_id`` in each connected component. Texts without words are linked like any others.
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprints, clusters = _cluster_documents(docs, shingle_words, max_distance)
    labels = clusters.select(
        "fingerprint", col("first_document.doc_id").alias("component_id")
    )
    return join_results(
        fingerprints.select("document.doc_id", "fingerprint"),
        col("fingerprint"),
        labels,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component: the one with the lowest id, breaking ties by lowest text hash."""
    _, clusters = _cluster_documents(docs, shingle_words, max_distance)
    # Cast to the stored key's exact type so that the join reuses the shuffle from dropDuplicates.
    join_key = (
        document_key()
        .cast(clusters.schema["first_document"].dataType)
        .alias("first_document")
    )
    unique_docs = docs.select(row_struct(docs), join_key).dropDuplicates(
        ["first_document"]
    )
    return unique_docs.join(
        clusters.select("first_document").distinct(), "first_document", "left_semi"
    ).select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return all pairs ``src < dst`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Exact duplicates share one fingerprint, and each fingerprint has a bounded number of neighbours, so the output
    grows linearly with the corpus. A split shard holds at most ``256 ** (max_distance + 1)`` values.
    """
    if not 1 <= max_distance <= 3:
        raise ValueError(f"the distance must be 1, 2 or 3 bits, not {max_distance}")
    # The differing bits fall in at most max_distance of the four byte pairs; the remaining pairs are anchors.
    byte_pairs = itertools.batched(range(_BYTES), 2)
    layouts = [
        sum(free_pairs, ())
        for free_pairs in itertools.combinations(byte_pairs, max_distance)
    ]
    assignments = _assign_shards(fingerprints, _anchor_masks(layouts))

    oversized_shards = materialize(
        assignments.groupBy("mask", "anchor")
        .count()
        .filter(col("count") > max_shard_size)
    )
    if not oversized_shards.isEmpty():
        masks_per_layout = [
            _anchor_masks(itertools.combinations(layout, max_distance + 1))
            for layout in layouts
        ]
        split_masks = map_from_arrays(_anchor_masks(layouts), array(*masks_per_layout))[
            col("mask")
        ]
        with_counts = skew_join(assignments, oversized_shards, ["mask", "anchor"])
        assignments = _assign_shards(
            with_counts,
            when(col("count").isNull(), array("mask")).otherwise(split_masks),
        )
        assignments = assignments.distinct()

    shards = assignments.repartition("mask", "anchor").sortWithinPartitions(
        "mask", "anchor", "fingerprint"
    )
    return shards.mapInArrow(
        functools.partial(_find_pairs_in_shards, max_distance), "src long, dst long"
    ).distinct()


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document`` key and ``fingerprint``, and each fingerprint's canonical ``first_document``."""
    fingerprints = materialize(
        docs.select(
            document_key().alias("document"),
            simhash_fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    min_document = min_by("document", struct(isnull("document.doc_id"), "document"))
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(min_document.alias("document"))
    )
    components = connected_components(
        find_near_duplicate_pairs(deduplicated.select("fingerprint"), max_distance)
    )
    joined = deduplicated.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    drop_scratch_tables(deduplicated)
    canonical_docs = materialize(
        labelled.groupBy("component").agg(min_document.alias("first_document"))
    )
    return fingerprints, materialize(
        skew_join(labelled, canonical_docs, "component").select(
            "fingerprint", "first_document"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = b"".join(map(xxhash.xxh64_digest, shingles, itertools.repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 8 * _BYTES)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
    )


def _anchor_masks(layouts: Iterable[tuple[int, ...]]) -> Column:
    """For each layout (a tuple of free byte positions), build a bitmask that selects all the other bytes."""
    masks = [
        bytes(0 if position in layout else 0xFF for position in range(_BYTES))
        for layout in layouts
    ]
    return array(
        *[
            lit(int.from_bytes(mask, "little", signed=True)).cast("long")
            for mask in masks
        ]
    )


def _assign_shards(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select(explode(masks).alias("mask"), "fingerprint")
    return exploded.select(
        "mask",
        col("fingerprint").bitwiseAND(col("mask")).alias("anchor"),
        "fingerprint",
    )


def _find_pairs_in_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a sorted stream of shards, buffering each batch's last shard because it may continue in the next."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        assignments = np.hstack(
            [buffered, [column.to_numpy() for column in batch.columns]]
        )
        complete, buffered = np.hsplit(
            assignments, find_run_starts(assignments[0], assignments[1])[-1:]
        )
        yield from _search_index(*complete, max_distance)
    yield from _search_index(*buffered, max_distance)


def _search_index(
    masks: np.ndarray, anchors: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator:
    num_rows = len(fingerprints)
    shard_ids = np.searchsorted(
        find_run_starts(masks, anchors), np.arange(num_rows), "right"
    )
    is_free = (masks[:, None] >> 8 * np.arange(_BYTES)) & 0xFF == 0
    anchor_bytes = _BYTES - is_free.sum(axis=1)

    row_idx, byte_idx = np.nonzero(is_free)
    terms = (shard_ids[row_idx] * _BYTES + byte_idx) * 256 + (
        (fingerprints[row_idx] >> 8 * byte_idx) & 0xFF
    )
    order = np.argsort(terms, kind="stable")
    postings = row_idx[order]
    posting_offsets = np.argsort(order)
    scan_lengths = np.searchsorted(terms[order], terms, "right") - posting_offsets - 1

    scan_costs = np.bincount(row_idx, scan_lengths, num_rows).astype(np.int64)
    for row_slice in slices_by_size(scan_costs, _POSTINGS_PER_BATCH):
        term_slice = slice(*np.searchsorted(row_idx, [row_slice.start, row_slice.stop]))
        probe_idx, candidate_idx = expand_ranges(
            posting_offsets[term_slice] + 1, scan_lengths[term_slice]
        )
        pair_keys, shared_bytes = count_values(
            row_idx[term_slice][probe_idx] * num_rows + postings[candidate_idx]
        )
        src_idx, dst_idx = np.divmod(pair_keys, num_rows)
        is_candidate = shared_bytes + anchor_bytes[src_idx] >= _BYTES - max_distance
        src = fingerprints[src_idx[is_candidate]]
        dst = fingerprints[dst_idx[is_candidate]]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        yield pa.record_batch({"src": src[is_match], "dst": dst[is_match]})
