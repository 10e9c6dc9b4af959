"""Graph algorithms: connected components, shortest paths, greedy leader selection and chain resolution.

Edges are DataFrames with ``src`` and ``dst`` columns of the same type. Each task processes at most
roughly ``edges_per_task`` edges, regardless of component size.
"""

import functools
import heapq
import itertools
import logging
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from namelink.operators.ranking import with_row_index
from namelink.operators.skew import skew_join, build_bloom_filter
from namelink.session import materialize

logger = logging.getLogger(__name__)

EDGES_PER_TASK = 100_000

# Level-by-level BFS runs while the frontier has at least this many nodes, up to a maximum depth.
_WIDE_FRONTIER_SIZE = 100
_MAX_BFS_LEVELS = 40


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a representative node.

    Each iteration partitions the edges across tasks, finds the local components, and contracts each
    into its lowest-hash node. Reseeding the hash per iteration contracts any graph, including long
    chains, in a logarithmic number of iterations (Boegeholz et al., ICDE 2020).
    """
    mappings, contracted_edges = _contract_graph(edges, edges_per_task)
    labels = materialize(_merge(contracted_edges, 1, len(mappings)))
    for mapping in reversed(mappings):
        joined = skew_join(mapping, labels.toDF("component", "final"), "component")
        labels = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def shortest_path_lengths(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` reachable from a root along directed edges, with its minimum distance in ``hops``.

    The ``from_root`` column flags edges that start at a root. Large graphs start with a level-by-level BFS, which
    shuffles only the frontier's outgoing edges. Long chains would need too many levels and are traversed per partition.
    """
    edges = materialize(edges)
    levels = [
        materialize(
            edges.where("from_root").selectExpr("src AS node", "0 AS hops").distinct()
        )
    ]
    edges = edges.select("src", "dst")
    is_large = edges.count() > edges_per_task
    visited = levels[0]
    while (
        is_large
        and len(levels) <= _MAX_BFS_LEVELS
        and (frontier_size := levels[-1].count()) >= _WIDE_FRONTIER_SIZE
    ):
        frontier = levels[-1].select(col("node").alias("src"))
        outgoing = build_bloom_filter(frontier, frontier_size)(edges, "_leaves").where(
            "_leaves"
        )
        reached = (
            skew_join(outgoing, frontier, "src", "inner")
            .select(col("dst").alias("node"))
            .distinct()
        )
        levels.append(
            materialize(
                reached.join(visited, "node", "left_anti").withColumn(
                    "hops", lit(len(levels))
                )
            )
        )
        visited = visited.union(levels[-1])
    remaining = (
        _exclude_edges(edges, "dst", visited.select("node"))
        if len(levels) > 1
        else edges
    )
    return visited.union(
        _propagate_hops_by_partition(remaining, levels[-1], edges_per_task).where(
            col("hops") >= len(levels)
        )
    )


def find_greedy_followers(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each follower ``node``, meaning one with an edge from a leader. All other nodes are leaders.

    Edges must point from earlier to later nodes, ordered by ``src_weight`` descending, then ``src``. In each
    iteration, every partition resolves the nodes that depend on no other partition, and the followers are removed.
    """
    (edges, is_single_partition), follower_batches = _bundle(edges, edges_per_task), []
    for iteration in itertools.count(1):
        logger.debug("finding followers, pass %d", iteration)
        with_in_degree = skew_join(
            edges, edges.groupBy("dst").count().toDF("src", "incoming"), "src"
        ).fillna({"incoming": 0})
        followers = with_in_degree.groupBy("bundle").applyInPandas(
            _local_greedy_followers, f"node {_node_type(edges)}"
        )
        if is_single_partition:
            return followers
        follower_batches.append(materialize(followers.distinct()))
        edges = materialize(
            _exclude_edges(
                _exclude_edges(edges, "dst", follower_batches[-1]),
                "src",
                follower_batches[-1],
            )
        )
        if edges.isEmpty():
            return functools.reduce(DataFrame.union, follower_batches)


def resolve_chains(steps: DataFrame) -> DataFrame:
    """Resolve each ``src`` to the final ``dst`` of its chain, with the number of ``hops``.

    ``steps`` must be acyclic, with one row per ``src``. Pointer jumping doubles the distance covered per iteration.
    """
    resolved = []
    chains = materialize(steps.select("src", "dst", lit(1).alias("hops")))
    unresolved = chains
    while True:
        extended = materialize(
            skew_join(
                unresolved, chains.toDF("dst", "onward", "more_hops"), "dst"
            ).select(
                "src",
                coalesce("onward", "dst").alias("dst"),
                (col("hops") + coalesce("more_hops", lit(0))).alias("hops"),
                col("onward").isNotNull().alias("moved"),
            )
        )
        resolved.append(extended.where(~col("moved")).drop("moved"))
        unresolved = extended.where("moved").drop("moved")
        chains = functools.reduce(DataFrame.union, resolved, unresolved)
        if unresolved.isEmpty():
            return chains


def _node_type(edges: DataFrame) -> str:
    return edges.schema["src"].dataType.simpleString()


def _contract_graph(
    edges: DataFrame, edges_per_task: int
) -> tuple[list[DataFrame], DataFrame]:
    """Contract the graph until it fits in one task. Return each iteration's node mapping and the remaining edges."""
    edges = materialize(edges.select("src", "dst"))
    mappings = []
    while (num_tasks := math.ceil(edges.count() / edges_per_task)) > 1:
        representative = min_by(
            "component", xxhash64("component", lit(len(mappings)))
        ).alias("component")
        mappings.append(
            materialize(
                _merge(edges, num_tasks, len(mappings))
                .groupBy("node")
                .agg(representative)
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))
    return mappings, edges


def _merge(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    return (
        edges.withColumns(
            {f"{end}_hash": xxhash64(end, lit(seed)) for end in ("src", "dst")}
        )
        .groupBy(pmod(xxhash64("src_hash", "dst_hash"), lit(num_tasks)))
        .applyInPandas(
            _local_connected_components,
            f"node {_node_type(edges)}, component {_node_type(edges)}",
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their representatives, then drop self-loops and duplicate edges."""
    for end in ("src", "dst"):
        edges = skew_join(edges, mapping.toDF(end, f"new_{end}"), end, "inner")
    cross_edges = edges.where(col("new_src") != col("new_dst"))
    return (
        cross_edges.select(least("new_src", "new_dst"), greatest("new_src", "new_dst"))
        .toDF("src", "dst")
        .distinct()
    )


def _exclude_edges(edges: DataFrame, end: str, nodes: DataFrame) -> DataFrame:
    """Drop edges whose ``end`` column is in ``nodes``, which must be distinct."""
    flagged = skew_join(edges, nodes.toDF(end).withColumn("_listed", lit(True)), end)
    return flagged.where(col("_listed").isNull()).drop("_listed")


def _bundle(edges: DataFrame, edges_per_task: int) -> tuple[DataFrame, bool]:
    """Add a ``bundle`` partition id that co-locates adjacent edges, and return whether there is only one partition.

    Edges are sorted by a depth-first traversal of the contracted graph, then by their contraction
    hierarchy. This keeps small components together and splits long chains in only a few places.
    """
    edges = materialize(edges)
    if edges.count() <= edges_per_task:
        return edges.withColumn("bundle", lit(0)), True
    mappings, contracted_edges = _contract_graph(edges, edges_per_task)
    keyed_edges = edges.withColumns(
        {"piece": col("dst"), "pieces": array(xxhash64("dst"), xxhash64("src"))}
    )
    for mapping in mappings:
        remapped = skew_join(
            keyed_edges, mapping.toDF("piece", "into"), "piece"
        ).withColumn("piece", coalesce("into", "piece"))
        keyed_edges = materialize(
            remapped.withColumn(
                "pieces", array_prepend("pieces", xxhash64("piece"))
            ).drop("into")
        )
    visit_order = contracted_edges.groupBy().applyInPandas(
        _local_traversal, f"piece {_node_type(edges)}, visit int"
    )
    ordered = with_row_index(
        skew_join(keyed_edges, materialize(visit_order), "piece"),
        ["visit", "pieces"],
        "bundle",
    )
    return (
        ordered.select(
            *edges.columns, expr(f"bundle DIV {edges_per_task:d} AS bundle")
        ),
        False,
    )


def _propagate_hops_by_partition(
    edges: DataFrame, start_nodes: DataFrame, edges_per_task: int
) -> DataFrame:
    """Propagate ``hops`` from ``start_nodes``. Each iteration fully traverses the partitions with updated nodes."""
    edges, is_single_partition = _bundle(edges, edges_per_task)
    distances = updates = start_nodes
    for iteration in itertools.count(1):
        logger.debug("counting hops, pass %d", iteration)
        seeded = skew_join(edges, updates.toDF("src", "hops"), "src")
        if not is_single_partition:
            seeded = seeded.join(
                seeded.dropna(subset="hops").select("bundle").distinct(),
                "bundle",
                "left_semi",
            )
        reached = seeded.groupBy("bundle").applyInPandas(
            _local_shortest_paths, distances.schema
        )
        if is_single_partition:
            return reached
        candidates = reached.withColumn("is_news", lit(True)).union(
            distances.withColumn("is_news", lit(False))
        )
        best = materialize(
            candidates.groupBy("node").agg(
                F.min(struct("hops", "is_news")).alias("best")
            )
        )
        distances, updates = (
            nodes.select("node", "best.hops")
            for nodes in (best, best.where("best.is_news"))
        )
        if updates.isEmpty():
            return distances


def _local_connected_components(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints = np.concatenate([edges["src"], edges["dst"]])
    nodes = pd.Index(
        endpoints[np.concatenate([edges["src_hash"], edges["dst_hash"]]).argsort()]
    ).unique()
    src = nodes.get_indexer(edges["src"])
    dst = nodes.get_indexer(edges["dst"])
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})


def _local_traversal(edges: pd.DataFrame) -> pd.DataFrame:
    neighbours = defaultdict(list)
    for src, dst in zip(edges["src"], edges["dst"]):
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    visit_order = {}
    stack = sorted(neighbours, key=lambda node: -len(neighbours[node]))
    while stack:
        if (node := stack.pop()) not in visit_order:
            visit_order[node] = len(visit_order)
            stack += neighbours[node]
    return pd.DataFrame(list(visit_order.items()), columns=["piece", "visit"])


def _local_shortest_paths(edges: pd.DataFrame) -> pd.DataFrame:
    neighbours = defaultdict(list)
    for src, dst in zip(edges["src"], edges["dst"]):
        neighbours[src].append(dst)
    seeds = edges.dropna(subset="hops")
    hops = {}
    queue = sorted(set(zip(seeds["hops"].astype(int), seeds["src"])))
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in hops:
            hops[node] = distance
            for neighbour in neighbours[node]:
                heapq.heappush(queue, (distance + 1, neighbour))
    return pd.DataFrame(list(hops.items()), columns=["node", "hops"])


def _local_greedy_followers(edges: pd.DataFrame) -> pd.DataFrame:
    """Find one partition's followers. A node is a leader once all ``incoming`` edges come from known followers."""
    sorted_edges = edges.sort_values(["src_weight", "src"], ascending=[False, True])
    followers, follower_in_degree = set(), Counter()
    for src, dst, in_degree in zip(
        sorted_edges["src"], sorted_edges["dst"], sorted_edges["incoming"]
    ):
        if src in followers:
            follower_in_degree[dst] += 1
        elif follower_in_degree[src] == in_degree:
            followers.add(dst)
    return pd.DataFrame({"node": list(followers)})
