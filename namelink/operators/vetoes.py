"""Union-find that applies links in a given order, subject to cannot-link constraints (``vetoes``).

Links and constraints are DataFrames of ``group, src, dst`` with integer nodes, and each node belongs to one group.
Links also have a unique ``turn`` that orders them. A group with too many links and constraints for one task is first
contracted, using two steps that do not change the result:

- An unconstrained node is still a singleton when its first link is processed, so that link always merges. Applying
  all such links at once at least halves the number of unconstrained nodes.
- The earliest links of a group do not depend on later ones, so one task can resolve a batch of them. A constraint
  applies only from the turn by which both endpoints have had a link, and counts toward the batch at that position.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from namelink.operators.graph import EDGES_PER_TASK, connected_components
from namelink.operators.ranking import with_running_count
from namelink.operators.skew import skew_join
from namelink.session import materialize

_ENDPOINT_COLUMNS = ("src", "dst")


def constrained_union_find(
    links: DataFrame, vetoes: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each linked ``node`` with its ``part``, the representative node of its component.

    In ascending ``turn`` order, each link merges its endpoints' components, unless a constraint spans the two.
    """
    components = _distinct_nodes(links).withColumn("part", col("node"))
    while (
        not _union_links_and_constraints(links, vetoes)
        .groupBy("group")
        .count()
        .filter(col("count") > links_per_task)
        .isEmpty()
    ):
        for merge_step in (_merge_unconstrained_nodes, _run_merge_round):
            node_mapping = materialize(merge_step(links, vetoes, links_per_task))
            components = materialize(_relabel_nodes(components, "part", node_mapping))
            vetoes = materialize(
                _contract_pairs(vetoes.drop("turn"), node_mapping).distinct()
            )
            links = (
                _contract_pairs(links, node_mapping)
                .groupBy("group", *_ENDPOINT_COLUMNS)
                .agg(F.min("turn").alias("turn"))
            )
            links = materialize(
                links.join(vetoes, list(_ENDPOINT_COLUMNS), "left_anti")
            )
            vetoes = materialize(_get_active_constraints(vetoes, links))
    return _relabel_nodes(
        components, "part", materialize(_settle(links, vetoes, links_per_task))
    )


def _merge_unconstrained_nodes(
    links: DataFrame, vetoes: DataFrame, links_per_task: int
) -> DataFrame:
    symmetric_links = links.selectExpr(
        "turn", "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    first_links = symmetric_links.groupBy("src").agg(min_by("dst", "turn").alias("dst"))
    return connected_components(
        first_links.join(_distinct_nodes(vetoes).toDF("src"), "src", "left_anti"),
        links_per_task,
    )


def _get_active_constraints(vetoes: DataFrame, links: DataFrame) -> DataFrame:
    """Return constraints whose endpoints both have a link, with the first ``turn`` at which they do. Others never apply."""
    endpoints = links.select("turn", explode(array(*_ENDPOINT_COLUMNS)).alias("node"))
    first_turns = materialize(
        endpoints.groupBy("node").agg(F.min("turn").alias("turn"))
    )
    for endpoint in _ENDPOINT_COLUMNS:
        vetoes = skew_join(
            vetoes, first_turns.toDF(endpoint, f"{endpoint}_turn"), endpoint, "inner"
        )
    return vetoes.select(
        "group", *_ENDPOINT_COLUMNS, greatest("src_turn", "dst_turn").alias("turn")
    )


def _run_merge_round(
    links: DataFrame, vetoes: DataFrame, links_per_task: int
) -> DataFrame:
    """Resolve the earliest batch of links in each group.

    Links that equal a constraint are already removed, so no constraint precedes a group's first link and every
    round makes progress.
    """
    edges = _union_links_and_constraints(
        links.withColumn("is_link", lit(True)), vetoes.withColumn("is_link", lit(False))
    )
    with_sort_key = edges.withColumn("step", struct("turn", "is_link"))
    ranked = with_running_count(with_sort_key, "group", "step", lit(True), "number")
    batch = materialize(
        ranked.filter(col("number") <= links_per_task).drop("number", "step")
    )
    return _settle(batch.filter("is_link"), batch.filter("NOT is_link"), links_per_task)


def _settle(links: DataFrame, vetoes: DataFrame, links_per_task: int) -> DataFrame:
    """Run a local union-find on hash buckets of groups. Most groups are tiny, so each task handles many."""
    edges = _union_links_and_constraints(links, vetoes.drop("turn"))
    num_buckets = max(math.ceil(edges.count() / links_per_task), 1)
    buckets = edges.groupBy(pmod(xxhash64("group"), lit(num_buckets)))
    return buckets.applyInArrow(_local_union_find, "node bigint, part bigint")


def _union_links_and_constraints(links: DataFrame, vetoes: DataFrame) -> DataFrame:
    return links.unionByName(vetoes, allowMissingColumns=True)


def _local_union_find(rows: pa.Table) -> pa.Table:
    """Run union-find in memory. Rows with a null ``turn`` are constraints, which each component tracks by row index."""
    parent, constraints_by_root = {}, defaultdict(set)

    def find_root(node: int) -> int:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node], node = parent[parent_node], parent_node
        return node

    sorted_rows = rows.sort_by("turn", null_placement="at_start")
    for row_index, (src, dst, turn) in enumerate(
        zip(
            *(
                sorted_rows[column].to_pylist()
                for column in (*_ENDPOINT_COLUMNS, "turn")
            )
        )
    ):
        smaller, larger = sorted(
            (find_root(src), find_root(dst)),
            key=lambda root: len(constraints_by_root[root]),
        )
        if turn is None:
            constraints_by_root[smaller].add(row_index)
            constraints_by_root[larger].add(row_index)
        elif smaller != larger and constraints_by_root[smaller].isdisjoint(
            constraints_by_root[larger]
        ):
            parent[smaller] = larger
            constraints_by_root[larger] |= constraints_by_root.pop(smaller)
    return pa.table(
        {"node": list(parent), "part": [find_root(node) for node in parent]}
    )


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array(*_ENDPOINT_COLUMNS)).alias("node")).distinct()


def _relabel_nodes(rows: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = skew_join(rows, node_mapping.toDF(column, "merged_into"), column)
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )


def _contract_pairs(pairs: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints, drop self-loops, and order each pair so that ``src < dst``."""
    for endpoint in _ENDPOINT_COLUMNS:
        pairs = _relabel_nodes(pairs, endpoint, node_mapping)
    return pairs.filter("src <> dst").withColumns(
        {"src": least(*_ENDPOINT_COLUMNS), "dst": greatest(*_ENDPOINT_COLUMNS)}
    )
