"""Token alignment between two tokenizers, A and B, e.g. for mapping a model's outputs to another vocabulary.

Both encode the text with a leading space. A *link* is an A token and a B token whose byte ranges overlap. Token
boundaries common to both split the text into *groups*, the shortest spans that consist of whole tokens on both sides.
Links are counted by id pair across the corpus, which shows the A tokens that each B token most often maps to.

All later steps read the output of :func:`tokenize_both`, so persist it if you run more than one.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    shiftleft,
    struct,
    xxhash64,
)

from namelink.functions.runs import sizes_to_offsets
from namelink.llm.arrays import count_values
from namelink.llm.documents import (
    Kernel,
    join_results,
    map_slices,
    map_texts,
    row_struct,
    unpack,
    with_struct_fields,
)
from namelink.llm.merge_path import merge_token_ends
from namelink.llm.token_codecs import Codec, split_words
from namelink.operators.skew import skew_join
from namelink.session import materialize

# Maximum number of id pairs whose counts are broadcast to every task, at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2_000_000

# Each distinct word is encoded once per batch of this size.
_ENCODE_BATCH_BYTES = 4 << 20
_ALIGN_BATCH_BYTES = 1 << 18
_TOKEN_COLUMNS = ["a_tokens", "b_tokens"]
_PAIR_COUNTS_TYPE = "array<struct<pair:bigint,count:bigint>>"
# Separator after an id in the serialized groups: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class TokenizerPair:
    """The two tokenizers to align."""

    a: Codec
    b: Codec


def tokenize_both(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add the token counts ``n_a`` and ``n_b``, and the packed token ids ``a_tokens`` and ``b_tokens``.

    A text gets no tokens if it is null or empty, or if it does not round-trip through both tokenizers.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        prefixed_texts = pc.binary_join_element_wise("", texts.cast(pa.utf8()), " ")
        words = split_words(prefixed_texts)
        word_dict = words.values.dictionary_encode()

        def encode_with(codec: Codec) -> pa.Array:
            if not codec.keeps_words_apart:
                return codec.encode(prefixed_texts)
            ids = codec.encode_words(word_dict.dictionary).take(word_dict.indices)
            offsets = words.offsets.to_numpy()
            is_invalid = np.logical_or.reduceat(
                ids.is_null().to_numpy(zero_copy_only=False), offsets[:-1]
            )
            return pa.ListArray.from_arrays(
                ids.offsets.take(offsets), ids.values, mask=pa.array(is_invalid)
            )

        encodings = encode_with(tokenizers.a), encode_with(tokenizers.b)
        is_valid = pc.and_(
            pc.not_equal(texts, ""), pc.and_(*[ids.is_valid() for ids in encodings])
        )
        empty_ids = pa.scalar([], encodings[0].type)
        a_ids, b_ids = (pc.if_else(is_valid, ids, empty_ids) for ids in encodings)
        fields = [
            a_ids.value_lengths(),
            b_ids.value_lengths(),
            tokenizers.a.layout.pack(a_ids),
            tokenizers.b.layout.pack(b_ids),
        ]
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(fields, ["n_a", "n_b", *_TOKEN_COLUMNS])

    schema = "n_a long, n_b long, a_tokens binary, b_tokens binary"
    return with_struct_fields(
        docs, map_texts(encode_batch, schema, slice_bytes=_ENCODE_BATCH_BYTES)
    )


def with_token_ids(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add the unpacked token ids as the array columns ``a_ids`` and ``b_ids``."""
    sides = zip((tokenizers.a.layout, tokenizers.b.layout), _TOKEN_COLUMNS)
    ids = [
        map_slices(
            layout.unpack, "array<int>", [column], pc.binary_length, _ALIGN_BATCH_BYTES
        )
        for layout, column in sides
    ]
    return tokens.withColumns(dict(zip(("a_ids", "b_ids"), ids)))


def with_alignment_links(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add the ordered ``links``, each with its token indices ``a`` and ``b`` and its ``group`` index, all zero-based."""
    return tokens.withColumn(
        "links",
        _map_alignments(
            _BatchAlignment.links, "array<struct<a:int,b:int,group:int>>", tokenizers
        ),
    )


def with_alignment_groups(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add the ordered ``groups``, each with its ``a_ids``, ``b_ids`` and byte range from ``start`` to ``end`` (exclusive).

    Offsets count the leading space as byte 0. A text without tokens has no groups.
    """
    schema = "array<struct<start:int,end:int,a_ids:array<int>,b_ids:array<int>>>"
    return tokens.withColumn(
        "groups", _map_alignments(_BatchAlignment.groups, schema, tokenizers)
    )


def count_links(tokens: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the link ``count`` per ``a_id`` and ``b_id``, with ``is_best`` marking the highest count for each B id.

    Duplicate rows are counted each time. Links are pre-aggregated map-side, so only distinct pairs are shuffled.
    """
    partial_counts = tokens.select(
        _map_alignments(
            _BatchAlignment.total_counts, _PAIR_COUNTS_TYPE, tokenizers
        ).alias("counts")
    )
    counts = (
        partial_counts.select(inline("counts"))
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    counts_by_id = counts.selectExpr(
        "int(pair >> 32) AS a_id", "int(pair & 4294967295) AS b_id", "count"
    )
    # Window partitions are bounded: a B id has at most one row per A id.
    return counts_by_id.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_alignment_stats(
    tokens: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add each text's ``groups`` as ``a1,a2|b1;a3|b2,b3``, ``n_groups``, ``n_links``, and link frequency statistics.

    ``n_best`` is the number of links whose id pair is marked ``is_best`` in ``counts``, and ``count_sum`` sums the counts
    of all links. Pairs missing from ``counts`` contribute 0. A text without tokens gets zeros and empty ``groups``.

    The ``max_broadcast_pairs`` most frequent pairs, which are the hot keys, are broadcast. The rest are looked up by a join.
    """
    pair_key = shiftleft(col("a_id").cast("long"), 32) + col("b_id")
    counts = materialize(counts.select(pair_key.alias("pair"), "count", "is_best"))
    hot_pairs = _PairCounts(
        counts.orderBy(desc("count"), "pair").limit(max_broadcast_pairs).toArrow()
    )
    rows = tokens.select(row_struct(tokens), "doc_id", *_TOKEN_COLUMNS)
    if counts.count() > max_broadcast_pairs:
        rows = join_results(
            rows,
            xxhash64("a_tokens"),
            _aggregate_rare_pairs(rows, tokenizers, counts, hot_pairs),
        )
    else:
        rows = rows.withColumns({"n_best": lit(0), "count_sum": lit(0)})

    schema = "groups string, n_groups long, n_links long, n_best long, count_sum long"
    stats = rows.withColumn(
        "own", _map_alignments(hot_pairs.describe, schema, tokenizers)
    )
    sums = [
        (col("own")[name] + coalesce(name, lit(0))).alias(name)
        for name in ("n_best", "count_sum")
    ]
    return unpack(stats, struct("own.groups", "own.n_groups", "own.n_links", *sums))


def _aggregate_rare_pairs(
    rows: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame,
    hot_pairs: "_PairCounts",
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each distinct text over the pairs that are not in ``hot_pairs``."""
    rare = rows.select(
        xxhash64("a_tokens"),
        _map_alignments(hot_pairs.others, _PAIR_COUNTS_TYPE, tokenizers),
    ).toDF("text", "rare")
    occurrences = materialize(
        rare.select("text", inline("rare")).toDF("text", "pair", "uses").distinct()
    )
    n_best = F.sum(col("uses") * col("is_best").cast("long"))
    count_sum = F.sum(col("uses") * col("count"))
    joined = skew_join(occurrences, counts, "pair", "inner")
    return materialize(
        joined.groupBy("text").agg(n_best.alias("n_best"), count_sum.alias("count_sum"))
    )


def _map_alignments(
    kernel: Kernel, result_type: str, tokenizers: TokenizerPair
) -> Column:
    a_layout = tokenizers.a.layout
    b_layout = tokenizers.b.layout

    def align_batch(a_tokens: pa.Array, b_tokens: pa.Array) -> pa.Array:
        return kernel(
            _BatchAlignment(
                a_layout.unpack(a_tokens),
                b_layout.unpack(b_tokens),
                a_layout.sizes,
                b_layout.sizes,
            )
        )

    return map_slices(
        align_batch, result_type, _TOKEN_COLUMNS, pc.binary_length, _ALIGN_BATCH_BYTES
    )


class _BatchAlignment:
    """Alignment of a batch of texts, merged as one sequence since each text ends on a boundary in both tokenizers."""

    def __init__(
        self, a_ids: pa.Array, b_ids: pa.Array, a_sizes: np.ndarray, b_sizes: np.ndarray
    ):
        self.id_count = max(len(a_sizes), len(b_sizes))
        self._a_sizes = a_sizes
        self._a = a_ids.flatten().to_numpy()
        self._b = b_ids.flatten().to_numpy()
        self._a_bounds, self._b_bounds = (
            sizes_to_offsets(ids.value_lengths().to_numpy()) for ids in (a_ids, b_ids)
        )
        self._links = merge_token_ends(
            sizes_to_offsets(a_sizes.take(self._a))[1:],
            sizes_to_offsets(b_sizes.take(self._b))[1:],
        )
        self.link_bounds = np.searchsorted(self._links.a, self._a_bounds)
        self.group_bounds = np.append(self._links.group, self._links.closes.sum())[
            self.link_bounds
        ]

    def pairs(self) -> np.ndarray:
        """Return the two token ids of each link, packed into one int64."""
        return self._a.take(self._links.a).astype(np.int64) << 32 | self._b.take(
            self._links.b
        )

    def links(self) -> pa.Array:
        offsets = self._a_bounds, self._b_bounds, self.group_bounds
        indices = [
            index - np.repeat(base[:-1], np.diff(self.link_bounds))
            for index, base in zip(self._links, offsets)
        ]
        return pa.ListArray.from_arrays(
            self.link_bounds, pa.StructArray.from_arrays(indices, ["a", "b", "group"])
        )

    def groups(self) -> pa.Array:
        (a_offsets, b_offsets), byte_offsets = self._cuts(), sizes_to_offsets(
            self._a_sizes.take(self._a)
        )
        text_starts = np.repeat(
            byte_offsets[self._a_bounds[:-1]], np.diff(self.group_bounds)
        )
        spans = (
            byte_offsets[a_offsets[:-1]] - text_starts,
            byte_offsets[a_offsets[1:]] - text_starts,
        )
        ids = pa.ListArray.from_arrays(a_offsets, self._a), pa.ListArray.from_arrays(
            b_offsets, self._b
        )
        groups = pa.StructArray.from_arrays(
            [*spans, *ids], ["start", "end", "a_ids", "b_ids"]
        )
        return pa.ListArray.from_arrays(self.group_bounds, groups)

    def total_counts(self) -> pa.Array:
        """Return the pair counts of the whole batch in the last row, leaving the other rows empty."""
        pairs, counts = count_values(self.pairs())
        return _build_pair_count_lists(
            np.append(np.zeros(len(self.link_bounds) - 1, int), len(pairs)),
            pairs,
            counts,
        )

    def listed_groups(self, labels: pa.Array) -> pa.Array:
        """Serialize each text's groups, given ``labels`` with a string for every combination of id and separator."""
        (a_offsets, b_offsets), (within_side, between_sides, between_groups, at_end) = (
            self._cuts(),
            range(len(_SEPARATORS)),
        )
        is_a = np.repeat(
            np.tile([True, False], len(a_offsets) - 1),
            np.diff([a_offsets, b_offsets]).T.ravel(),
        )
        ids = np.empty(len(is_a), np.int32)
        ids[is_a], ids[~is_a] = self._a, self._b
        offsets = self._a_bounds + self._b_bounds
        separators = np.full(len(ids), within_side, np.int32)
        separators[a_offsets[1:] + b_offsets[:-1] - 1] = between_sides
        separators[a_offsets[1:] + b_offsets[1:] - 1] = between_groups
        separators[offsets[offsets > 0] - 1] = at_end
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, labels.take(ids * len(_SEPARATORS) + separators)
            ),
            "",
        )

    def _cuts(self) -> list[np.ndarray]:
        """Return the group offsets into the A tokens and into the B tokens, including the end of the last group."""
        return [
            np.append(0, side[self._links.closes] + 1)
            for side in (self._links.a, self._links.b)
        ]


class _PairCounts:
    """Lookup table of id pair counts that is broadcast to every task."""

    def __init__(self, counts: pa.Table):
        self._pairs = pd.Index(counts["pair"].to_numpy())
        # A missing pair gets index -1, which selects the zero appended at the end.
        self._values = np.append(counts["is_best"].to_numpy(), False), np.append(
            counts["count"].to_numpy(), 0
        )
        self._labels = None

    def describe(self, alignment: _BatchAlignment) -> pa.Array:
        if self._labels is None:
            self._labels = pa.array(
                [
                    f"{token_id}{sep}"
                    for token_id in range(alignment.id_count)
                    for sep in _SEPARATORS
                ]
            )
        indices = self._pairs.get_indexer(alignment.pairs())
        sums = [
            np.diff(sizes_to_offsets(values[indices])[alignment.link_bounds])
            for values in self._values
        ]
        fields = [
            alignment.listed_groups(self._labels),
            np.diff(alignment.group_bounds),
            np.diff(alignment.link_bounds),
            *sums,
        ]
        return pa.StructArray.from_arrays(
            fields, ["groups", "n_groups", "n_links", "n_best", "count_sum"]
        )

    def others(self, alignment: _BatchAlignment) -> pa.Array:
        """Count, for each text, the pairs that are missing from this lookup table."""
        missing_links = np.flatnonzero(self._pairs.get_indexer(alignment.pairs()) < 0)
        codes, pairs = pd.factorize(alignment.pairs()[missing_links])
        keys, counts = count_values(
            np.searchsorted(alignment.link_bounds[1:], missing_links, "right") << 32
            | codes
        )
        offsets = np.searchsorted(keys >> 32, np.arange(len(alignment.link_bounds)))
        return _build_pair_count_lists(offsets, pairs[keys & 0xFFFFFFFF], counts)


def _build_pair_count_lists(
    offsets: np.ndarray, pairs: np.ndarray, counts: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([pairs, counts], ["pair", "count"])
    )
