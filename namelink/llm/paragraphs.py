"""Find near-duplicate paragraphs across documents with MinHash LSH (Broder, 1997; Indyk and Motwani, 1998).

A paragraph is a line with a minimum number of words. Identical paragraphs are deduplicated up front. Those
that collide in a band are linked if the exact Jaccard similarity of their word shingles meets the threshold,
and each connected component is kept only in the lowest-id document that contains one of its members.

Buckets are never expanded into all pairs. Members are first compared with one representative, which resolves
nearly all buckets. In the rest, members with too few shared shingles to match anything are pruned, and those
outside the largest component are compared with all other members, in tiles of bounded size.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from namelink.functions.runs import sizes_to_offsets, expand_ranges
from namelink.llm.arrays import RangeHashes, mix_hash
from namelink.llm.documents import join_results, document_key, map_texts
from namelink.llm.words import TokenizedTexts
from namelink.operators.graph import connected_components
from namelink.operators.skew import skew_join_with_counts, skew_join
from namelink.session import materialize, drop_scratch_tables

_ROUNDING_TOLERANCE = 1e-9
_COLUMNS_PER_BATCH = 4_096


@dataclass(frozen=True)
class LshConfig:
    """LSH settings, including the Jaccard ``similarity`` threshold and the required ``recall`` at that threshold."""

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 128
    shingles_per_tile: int = 30_000

    def tune(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` meeting the recall target, maximizing rows per band to reduce false positives."""
        if not (0 < self.similarity < 1 and 0 < self.recall < 1):
            raise ValueError("the similarity and the recall must lie between 0 and 1")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.similarity**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes are too few for a recall of {self.recall}"
        )

    def suffices(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return (
            intersection_size
            >= self.similarity * (size_sum - intersection_size) - _ROUNDING_TOLERANCE
        )


def find_duplicate_paragraphs(
    docs: DataFrame, min_words: int, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Return the paragraphs to remove: ``document``, word range ``[first, after)`` and retained doc id ``kept_in``."""
    if min_words < banding.shingle_words:
        raise ValueError("a paragraph must be at least one shingle long")
    kernel = functools.partial(
        _compute_signatures, min_words, banding.shingle_words, *banding.tune()
    )
    signatures = map_texts(
        kernel,
        "array<struct<first:int,after:int,paragraph:binary,buckets:array<bigint>>>",
    )
    paragraphs = docs.select(
        document_key().alias("document"), signatures.alias("signed")
    )
    paragraphs = materialize(paragraphs.select("document", inline("signed")))

    members = _find_bucket_collisions(paragraphs)
    shingles = _extract_shingles(docs, paragraphs, members, banding.shingle_words)
    components = connected_components(
        _link_to_representatives(members, shingles, banding)
    )
    remaining_links = materialize(
        _find_remaining_links(
            materialize(_with_component_labels(members, components)), shingles, banding
        )
    )
    if not remaining_links.isEmpty():
        components = connected_components(remaining_links.union(components))

    labelled = materialize(
        _with_component_labels(paragraphs.drop("buckets"), components)
    )
    drop_scratch_tables(paragraphs, members, shingles)
    component_stats = labelled.groupBy("component").agg(
        F.min("document.doc_id").alias("kept_in"), count("*").alias("count")
    )
    clustered = skew_join_with_counts(
        labelled,
        materialize(component_stats.filter(col("count") > 1)),
        "component",
        "count",
    )
    duplicates = clustered.filter(~col("document.doc_id").eqNullSafe(col("kept_in")))
    return duplicates.select("document", "first", "after", "kept_in")


def _find_bucket_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return the distinct paragraphs of each multi-member bucket, ranked most frequent first, then shortest."""
    rank = struct(
        (-count("*")).alias("rarity"), F.min(col("after") - col("first")).alias("words")
    )
    distinct_paragraphs = materialize(
        paragraphs.groupBy("paragraph", "buckets").agg(rank.alias("rank"))
    )
    members = distinct_paragraphs.select(
        "paragraph", "rank", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    collisions = materialize(
        skew_join_with_counts(members, shared_buckets, "bucket", "count").drop("count")
    )
    drop_scratch_tables(distinct_paragraphs, shared_buckets)
    return collisions


def _extract_shingles(
    docs: DataFrame, paragraphs: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the distinct ``shingles`` of each colliding ``paragraph``, read from one document that contains it."""

    def kernel(texts: pa.Array, span_lists: pa.Array) -> list[list[tuple]]:
        words = TokenizedTexts(texts)
        shingles = RangeHashes(words.hashes).windows(shingle_words).view(np.int64)

        def get_distinct_shingles(
            offset: int, first: int, after: int, paragraph: bytes
        ) -> tuple:
            return paragraph, np.unique(
                shingles[offset + first : offset + after - shingle_words + 1]
            )

        return [
            [get_distinct_shingles(offset, **span) for span in spans]
            for offset, spans in zip(words.bounds, span_lists.to_pylist())
        ]

    locations = paragraphs.groupBy("paragraph").agg(
        F.min(struct("document", "first", "after")).alias("place")
    )
    locations = locations.join(
        members.select("paragraph"), "paragraph", "left_semi"
    ).select("paragraph", "place.*")
    spans_by_doc = locations.groupBy("document").agg(
        collect_list(struct("first", "after", "paragraph")).alias("wanted")
    )
    texts = join_results(
        docs.select("doc_id", "text"),
        document_key(),
        materialize(spans_by_doc),
        "inner",
    )
    shingle_sets = map_texts(
        kernel, "array<struct<paragraph:binary,shingles:array<bigint>>>", "wanted"
    )
    return materialize(
        texts.select(shingle_sets.alias("read")).select(inline("read")).distinct()
    )


def _link_to_representatives(
    members: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    with_representative = _with_bucket_totals(
        members, F.min(struct("rank", "paragraph"))["paragraph"].alias("dst")
    )
    pairs = with_representative.select(col("paragraph").alias("src"), "dst")
    pairs = materialize(pairs.filter(col("src") != col("dst")).distinct())
    pair_shingles = skew_join(pairs, shingles.toDF("dst", "theirs"), "dst").join(
        shingles.toDF("src", "own"), "src"
    )
    is_similar = banding.suffices(
        size(array_intersect("own", "theirs")), size("own") + size("theirs")
    )
    return pair_shingles.filter(is_similar).select("src", "dst")


def _find_remaining_links(
    members: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return enough edges to merge any components that have similar members in the same bucket."""
    is_unresolved = (
        (count("*") > 2) & (F.min("component") < F.max("component"))
    ).alias("unsettled")
    members = materialize(
        _with_bucket_totals(members, is_unresolved).filter("unsettled")
    )
    if members.isEmpty():
        return members.select("paragraph", "component").toDF("src", "dst")
    shingles = materialize(
        shingles.join(members.select("paragraph"), "paragraph", "left_semi")
    )

    by_shingle = shingles.select(
        "paragraph", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("paragraph").alias("paragraph"), count("*").alias("n")
    ).filter("n = 1")
    sizes = shingles.join(
        unshared_shingles.groupBy("paragraph").count(), "paragraph", "left"
    ).select(
        "paragraph",
        size("shingles").alias("size"),
        coalesce("count", lit(0)).alias("private"),
    )
    members = _with_bucket_totals(
        materialize(members.join(sizes, "paragraph")), F.min("size").alias("least")
    )
    members = materialize(
        members.filter(banding.suffices(expr("size - private"), expr("size + least")))
    )

    by_tile = (
        _assign_tiles(members, banding.shingles_per_tile)
        .join(shingles, "paragraph")
        .groupBy("bucket", "tile")
    )
    tiles = by_tile.agg(collect_list(struct("component", "shingles")).alias("members"))
    return tiles.select("members").mapInArrow(
        functools.partial(_link_tiles, banding), "src binary, dst binary"
    )


def _assign_tiles(members: DataFrame, shingles_per_tile: int) -> DataFrame:
    """Hash buckets into blocks and assign each block pair a ``tile``, skipping pairs within the largest component."""
    weights = members.groupBy("bucket", "component").agg(F.sum("size").alias("weight"))
    layouts = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / shingles_per_tile).alias("main_hands"),
        ceil((F.sum("weight") - F.max("weight")) / shingles_per_tile).alias(
            "stray_hands"
        ),
    )
    members = skew_join(
        members, materialize(layouts.filter("stray_hands > 0")), "bucket", "inner"
    )
    in_main = col("component") == col("main")
    num_other_blocks = col("stray_hands")
    num_main_blocks = col("main_hands")
    paragraph_hash = xxhash64("paragraph")
    block = when(
        in_main, num_other_blocks + pmod(paragraph_hash, num_main_blocks)
    ).otherwise(pmod(paragraph_hash, num_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_main, num_other_blocks).otherwise(num_other_blocks + num_main_blocks)
        - 1,
    )
    tiles = transform(
        paired_blocks, lambda other: array(least(block, other), greatest(block, other))
    )
    return members.select(
        "bucket", explode(tiles).alias("tile"), "paragraph", "component"
    )


def _with_bucket_totals(members: DataFrame, agg_expr: Column) -> DataFrame:
    """Add a per-bucket aggregate to each member. A window function would send a hot bucket to a single task."""
    totals = materialize(
        members.groupBy("bucket").agg(agg_expr, count("*").alias("members"))
    )
    return skew_join_with_counts(members, totals, "bucket", "members").drop("members")


def _with_component_labels(paragraphs: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(
        paragraphs, components.toDF("paragraph", "component"), "paragraph"
    )
    return joined.withColumn("component", coalesce("component", "paragraph"))


def _compute_signatures(
    min_words: int, shingle_words: int, bands: int, rows: int, texts: pa.Array
) -> pa.Array:
    words = TokenizedTexts(texts)
    line_bounds = words.line_bounds()
    paragraph_lines = np.flatnonzero(np.diff(line_bounds) >= min_words)
    word_starts = line_bounds[paragraph_lines]
    word_ends = line_bounds[paragraph_lines + 1]
    shingle_counts = word_ends - word_starts - shingle_words + 1
    shingles = RangeHashes(words.hashes).windows(shingle_words)[
        expand_ranges(word_starts, shingle_counts)[1]
    ]

    seeds = mix_hash(np.arange(1, bands * rows + 1, dtype=np.uint64))
    shingles, shingle_offsets = (
        shingles.astype(np.uint32),
        sizes_to_offsets(shingle_counts)[:-1],
    )
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, shingle_offsets)
        for multiplier in seeds.astype(np.uint32) | 1
    ]
    buckets = (
        mix_hash(np.transpose(min_hashes) + seeds).reshape(-1, bands, rows).sum(axis=2)
    )

    digests = [
        xxhash.xxh3_128_digest(words.hashes[start:end])
        for start, end in zip(word_starts, word_ends)
    ]
    text_offsets = words.bounds[words.text[word_starts]]
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(word_starts) + 1) * bands, buckets.ravel().view(np.int64)
    )
    fields = [
        word_starts - text_offsets,
        word_ends - text_offsets,
        pa.array(digests, pa.binary()),
        bucket_lists,
    ]
    paragraphs = pa.StructArray.from_arrays(
        fields, ["first", "after", "paragraph", "buckets"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_starts, words.bounds), paragraphs
    )


def _link_tiles(
    banding: LshConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = set()
        for tile in batch["members"]:
            components, shingles = tile.values.flatten()
            sizes, component_ids = (
                shingles.value_lengths().to_numpy(),
                components.to_pylist(),
            )
            is_similar = banding.suffices(
                _count_shared_shingles(shingles.flatten().to_numpy(), sizes),
                sizes[:, None] + sizes,
            )
            links.update(
                zip(
                    component_ids,
                    (component_ids[root] for root in _find_component_roots(is_similar)),
                )
            )
        rows = [{"src": src, "dst": dst} for src, dst in links if src != dst]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"src": pa.binary(), "dst": pa.binary()})
        )


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``shingles``."""
    vocabulary, column = np.unique(shingles, return_inverse=True)
    set_ids, (batch_ids, column) = np.repeat(np.arange(len(sizes)), sizes), np.divmod(
        column, _COLUMNS_PER_BATCH
    )
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for batch_id in range(math.ceil(len(vocabulary) / _COLUMNS_PER_BATCH)):
        incidence = np.zeros(
            (len(sizes), min(len(vocabulary), _COLUMNS_PER_BATCH)), np.float32
        )
        incidence[set_ids[batch_ids == batch_id], column[batch_ids == batch_id]] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index reachable from each node, given a symmetric adjacency matrix with self-loops."""
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots
