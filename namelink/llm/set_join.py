"""Exact Jaccard set similarity join with a size-aware heavy-light plan (Deng, Tao and Li, SIGMOD 2018).

Each set is a row with a unique ``id`` and an array of distinct ``elements``. With elements ordered by ascending
frequency, two similar sets must share ``c`` elements within short *prefixes* (Wang, Li and Feng, SIGMOD 2012). Sets
with small prefixes enumerate their ``c``-element subsets and are joined on them. Sets with large prefixes scan the
posting lists of their elements for candidates that appear at least ``c`` times. The boundary between small and large
is chosen to minimize the estimated cost. Each candidate pair is then verified against the full sets.

A *posting* is a set's entry in the inverted index under a ``key``. Its ``reach`` is an upper bound on the overlap
with any other set for which that key is among the first ``c`` shared elements.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from namelink.operators.graph import connected_components
from namelink.operators.ranking import top_k
from namelink.operators.skew import skew_join_with_counts, fan_out, skew_join
from namelink.session import materialize, drop_scratch_tables

# Indexing one subset costs about as much as scanning this many posting list entries.
_ENTRIES_PER_SUBSET = 4
# Subset enumeration never pays off above this prefix size. It caps the histogram used to choose the boundary.
_MAX_BOUNDARY = 4_096
# Scan only the head of each posting list while a full scan would visit more than this many entries per posting.
_HOT_LIST_THRESHOLD = 8
_POSTING_COLUMNS = ["id", "size", "component", "reach"]


@dataclass(frozen=True)
class SetJoinConfig:
    """Sets match if their Jaccard similarity is at least ``min_percent``. The other fields only affect the plan.

    Subsets have ``subset_size`` elements. ``boundary``, if set, is the smallest prefix size treated as large.
    """

    min_percent: int = 80
    subset_size: int = 2
    boundary: int | None = None

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and self.subset_size >= 1):
            raise ValueError(
                "the similarity must lie above 0 and up to 100 percent, and a subset needs an element"
            )

    def suffices(self, shared: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets of these sizes with ``shared`` common elements meet the similarity threshold."""
        return 100 * shared.cast("long") >= self.min_percent * (
            size_a.cast("long") + size_b - shared
        )


def find_similar_sets(
    sets: DataFrame, rule: SetJoinConfig = SetJoinConfig()
) -> DataFrame:
    """Return all matching pairs ``src < dst`` with their ``jaccard``. ``n`` similar sets yield ``n * (n - 1) / 2``."""
    postings = _filter_cross_component_lists(
        _build_prefix_postings(sets, rule), rule.subset_size
    )
    return _verified(_find_all_candidates(postings, rule), sets, rule)


def find_set_components(
    sets: DataFrame, rule: SetJoinConfig = SetJoinConfig()
) -> DataFrame:
    """Return each ``node`` that has a match with its connected ``component``, identified by one member's id.

    Sets already known to be connected are not compared. While posting lists are hot, only their heads are scanned,
    which connects a large cluster of near-duplicates in linear time. A final full scan finds the remaining matches.
    """
    postings = _filter_cross_component_lists(
        _build_prefix_postings(sets, rule), rule.subset_size
    )
    edges = sets.limit(0).select(col("id").alias("src"), col("id").alias("dst"))
    prev_cost = math.inf
    while (
        _HOT_LIST_THRESHOLD * postings.count()
        < (cost := _estimate_scan_cost(postings))
        < prev_cost / 2
    ):
        edges = edges.union(
            materialize(
                _verified(_find_head_candidates(postings, rule), sets, rule).drop(
                    "jaccard"
                )
            )
        )
        merged = postings.join(
            connected_components(edges).toDF("id", "merged"), "id", "left"
        )
        relabelled = merged.withColumn("component", coalesce("merged", "id")).select(
            "key", *_POSTING_COLUMNS
        )
        prev_postings = postings
        postings = _filter_cross_component_lists(relabelled, rule.subset_size)
        prev_cost = cost
        drop_scratch_tables(prev_postings)
    return connected_components(
        edges.union(
            _verified(_find_all_candidates(postings, rule), sets, rule).drop("jaccard")
        )
    )


def choose_boundary(
    prefix_sizes: np.ndarray, sets: np.ndarray, scan_costs: np.ndarray, subset_size: int
) -> int:
    """Return the cheapest boundary, given the number of ``sets`` and the scan cost for each ascending prefix size."""
    subset_counts = sets * np.array(
        [float(math.comb(size, subset_size)) for size in prefix_sizes]
    )
    cost_deltas = np.cumsum(
        np.append(0, _ENTRIES_PER_SUBSET * subset_counts - scan_costs)
    )
    return int(np.append(0, prefix_sizes + 1)[cost_deltas.argmin()])


def _build_prefix_postings(sets: DataFrame, rule: SetJoinConfig) -> DataFrame:
    """Build postings for each set's prefix. Elements unique to one set sort first and are not indexed."""
    elements = sets.select(
        "id", F.size("elements").alias("size"), explode("elements").alias("key")
    )
    key_counts = materialize(elements.groupBy("key").count().filter(col("count") > 1))
    reverse_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("count"), desc("key"))
    )
    ranked = skew_join_with_counts(elements, key_counts, "key", "count").withColumn(
        "reach", reverse_rank + rule.subset_size - 1
    )
    # Pad all sets with the same sentinel elements so that even the smallest similar sets share a full subset.
    padding = sets.select("id", F.size("elements").alias("size")).filter(
        col("size") > 0
    )
    padding = padding.withColumn(
        "key", explode(lit(list(range(1, rule.subset_size))).cast("array<bigint>"))
    )
    postings = ranked.drop("count").unionByName(
        padding.withColumn("reach", col("key").cast("int"))
    )
    in_prefix = rule.suffices(col("reach"), col("size"), col("reach"))
    return postings.filter(in_prefix).withColumn("component", col("id"))


def _filter_cross_component_lists(postings: DataFrame, copies: int) -> DataFrame:
    """Keep the posting lists that span multiple components, and at most ``copies`` lists with identical members.

    Adds the list's ``length``, ``is_main`` (whether the posting is in the list's largest component)
    and ``partners`` (the number of entries the posting must scan).
    """
    postings = materialize(postings)
    members_hash = bit_xor(xxhash64("id")).alias("members")
    max_reach = F.max("reach").alias("best_reach")
    component_stats = postings.groupBy("key", "component").agg(
        count("*").alias("count"), members_hash, max_reach
    )
    list_stats = component_stats.groupBy("key").agg(
        F.sum("count").alias("length"),
        F.max(struct("count", "component")).alias("main"),
        bit_xor("members").alias("members"),
        F.max("best_reach").alias("best_reach"),
    )
    cross_lists = top_k(
        list_stats.filter("length > main.count"),
        ["members"],
        [desc("best_reach"), "key"],
        copies,
    )
    cross_lists = materialize(cross_lists.select("key", "length", "main"))
    joined = skew_join_with_counts(postings, cross_lists, "key", "length")
    derived_cols = (
        "component = main.component AS is_main",
        "length - main.count AS partners",
    )
    filtered = materialize(
        joined.selectExpr("key", *_POSTING_COLUMNS, "length", *derived_cols)
    )
    drop_scratch_tables(postings, cross_lists)
    return filtered


def _estimate_scan_cost(postings: DataFrame) -> float:
    return postings.agg(F.sum(col("partners").cast("double"))).first()[0] or 0


def _find_head_candidates(postings: DataFrame, rule: SetJoinConfig) -> DataFrame:
    """Find candidate pairs by comparing each posting only with its list's head, the set most likely to match."""
    head = max_by(
        struct(*_POSTING_COLUMNS), struct(col("reach") / col("size"), "id")
    ).alias("other")
    heads = materialize(postings.groupBy("key").agg(head, count("*").alias("count")))
    posting_pairs = skew_join_with_counts(
        postings.select("key", struct(*_POSTING_COLUMNS).alias("own")),
        heads,
        "key",
        "count",
    )
    return _filter_pairs_by_overlap(posting_pairs, rule, rule.subset_size)


def _find_all_candidates(postings: DataFrame, rule: SetJoinConfig) -> DataFrame:
    """Find cross-component pairs with enough prefix overlap, using subsets for small prefixes and scans otherwise."""
    scan_cost = F.sum(col("partners").cast("double")).alias("entries")
    prefixes = materialize(
        postings.groupBy("id").agg(count("*").alias("prefix"), scan_cost)
    )
    histogram = (
        prefixes.filter(col("prefix") < _MAX_BOUNDARY)
        .groupBy("prefix")
        .agg(count("*"), F.sum("entries"))
    )
    prefix_sizes, set_counts, scan_costs = (
        column.to_numpy() for column in histogram.toArrow().sort_by("prefix").columns
    )
    boundary = (
        choose_boundary(prefix_sizes, set_counts, scan_costs, rule.subset_size)
        if rule.boundary is None
        else rule.boundary
    )

    with_prefix = postings.join(
        prefixes.filter(col("prefix") >= rule.subset_size), "id"
    )
    subsets = _filter_cross_component_lists(
        _build_subset_postings(
            with_prefix.filter(col("prefix") < boundary), rule.subset_size
        ),
        copies=1,
    )
    # The cost model ignores subset list lengths. For near-duplicates those lists are just as long and more numerous.
    if (
        rule.boundary is None
        and _estimate_scan_cost(subsets) > scan_costs[prefix_sizes < boundary].sum()
    ):
        boundary, subsets = 0, subsets.limit(0)
    subset_pairs = _filter_pairs_by_overlap(
        _self_join_postings(subsets, lit(True), rule), rule, 1
    )
    return subset_pairs.union(
        _filter_pairs_by_overlap(
            _self_join_postings(with_prefix, col("prefix") >= boundary, rule),
            rule,
            rule.subset_size,
        )
    )


def _build_subset_postings(postings: DataFrame, subset_size: int) -> DataFrame:
    """Build one posting per subset of each prefix, with the ``reach`` of the subset's last element."""
    sorted_prefix = sort_array(collect_list(struct("reach", "key")), asc=False).alias(
        "rest"
    )
    subsets = (
        postings.groupBy("id", "size", "component")
        .agg(sorted_prefix)
        .withColumn("key", lit(0))
    )
    for _ in range(subset_size):
        exploded = subsets.select(
            "id",
            "size",
            "component",
            "key",
            "rest",
            posexplode("rest").alias("place", "next"),
        )
        remaining = F.slice("rest", col("place") + 2, F.size("rest"))
        subsets = exploded.withColumns(
            {
                "key": xxhash64("key", "next.key"),
                "reach": col("next.reach"),
                "rest": remaining,
            }
        )
    return subsets.select("key", *_POSTING_COLUMNS)


def _self_join_postings(
    postings: DataFrame, is_probe: Column, rule: SetJoinConfig
) -> DataFrame:
    """Pair ``own`` and ``other`` postings of a list where either ``is_probe`` and either could be the smaller set.

    Both conditions are encoded as a bitmask in the join key, and ``other`` excludes the main component, so the
    many pairs these rule out are never generated.
    """
    could_be_smaller = rule.suffices(col("reach"), col("size"), col("size"))
    flags = 2 * is_probe.cast("int") + could_be_smaller.cast("int")
    compatible_flags = F.filter(
        lit([0, 1, 2, 3]), lambda other_flags: other_flags.bitwiseOR(flags) == 3
    )
    left = postings.select(
        "key", flags.alias("traits"), struct(*_POSTING_COLUMNS).alias("own"), "is_main"
    )
    right = postings.filter(~col("is_main")).select(
        "key", explode(compatible_flags), struct(*_POSTING_COLUMNS)
    )
    return fan_out(
        left, right.toDF("key", "traits", "other"), ["key", "traits"]
    ).filter("is_main OR own.id < other.id")


def _filter_pairs_by_overlap(
    posting_pairs: DataFrame, rule: SetJoinConfig, min_count: int
) -> DataFrame:
    """Return cross-component pairs ``src < dst`` that pass the overlap bound on at least ``min_count`` keys."""
    can_match = rule.suffices(
        least("own.reach", "other.reach"), col("own.size"), col("other.size")
    )
    candidates = posting_pairs.filter(
        can_match & (col("own.component") != col("other.component"))
    )
    pair_cols = least("own.id", "other.id").alias("src"), greatest(
        "own.id", "other.id"
    ).alias("dst")
    return (
        candidates.groupBy(*pair_cols)
        .count()
        .filter(col("count") >= min_count)
        .drop("count")
    )


def _verified(pairs: DataFrame, sets: DataFrame, rule: SetJoinConfig) -> DataFrame:
    pairs = materialize(pairs)
    for side in ("src", "dst"):
        elements = sets.select("id", "elements").toDF(side, f"of_{side}")
        pairs = skew_join(pairs, elements, side, "inner", salt_by=["src", "dst"])
    sizes = (
        F.size(array_intersect("of_src", "of_dst")),
        F.size("of_src"),
        F.size("of_dst"),
    )
    # Use a generator expression so that Spark does not recompute the intersection for each use of its size.
    with_sizes = pairs.select(
        "src", "dst", inline(array(struct(*sizes))).alias("shared", "size_a", "size_b")
    )
    matches = with_sizes.filter(
        rule.suffices(col("shared"), col("size_a"), col("size_b"))
    )
    return matches.selectExpr(
        "src", "dst", "shared / (bigint(size_a) + size_b - shared) AS jaccard"
    )
