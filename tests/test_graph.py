"""Tests for the graph operators, with ``edges_per_task`` set low enough to force distributed execution."""

import random
from collections import defaultdict

import pytest
from namelink.operators.graph import (
    resolve_chains,
    connected_components,
    find_greedy_followers,
    shortest_path_lengths,
)
from namelink.sources.tables import read_table
from tests.brute_force import text
from tests.support import assert_df_rows, collect_rows

_RNG = random.Random(4)
STAR_EDGES = [(100, leaf) for leaf in range(101, 160)] + [(159, 160), (160, 161)]
DISJOINT_EDGES = [(node, node + 1) for node in range(200, 260, 2)]
RANDOM_EDGES = [tuple(_RNG.sample(range(300, 320), 2)) for _ in range(60)]
CHAIN_EDGES = [(node, node + 1) for node in range(400, 700)]


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_match_reference(spark, edges_per_task):
    edges = STAR_EDGES + DISJOINT_EDGES + RANDOM_EDGES + CHAIN_EDGES
    labels = collect_rows(
        connected_components(
            spark.createDataFrame(edges, "src bigint, dst bigint"), edges_per_task
        )
    )
    actual = [
        sorted(node for node, _ in members)
        for members in text.group_by(labels, lambda row: row[1]).values()
    ]
    assert sorted(actual) == sorted(
        map(sorted, text.find_connected_components(build_adjacency(edges)))
    )


def test_shortest_paths_in_components_exceeding_task_limit(spark):
    adjacency = build_adjacency(STAR_EDGES + DISJOINT_EDGES + RANDOM_EDGES)
    roots = {101, 200, 202, 300}
    edges_df = spark.createDataFrame(
        [(a, b, a in roots) for a in adjacency for b in adjacency[a]],
        "src bigint, dst bigint, from_root boolean",
    )
    assert_df_rows(
        shortest_path_lengths(edges_df, edges_per_task=50),
        [
            item
            for root in roots
            for item in text.compute_hop_distances(root, adjacency).items()
        ],
    )


def test_greedy_followers_in_components_exceeding_task_limit(spark):
    adjacency = build_adjacency(
        STAR_EDGES + DISJOINT_EDGES + RANDOM_EDGES + CHAIN_EDGES[:60]
    )
    weights = {node: _RNG.randrange(4) for node in adjacency}
    order = sorted(adjacency, key=lambda node: (-weights[node], node))
    leaders = set()
    for node in order:
        if not adjacency[node] & leaders:
            leaders.add(node)
    edges = [
        (a, b, weights[a])
        for a in adjacency
        for b in adjacency[a]
        if order.index(a) < order.index(b)
    ]
    followers_df = find_greedy_followers(
        spark.createDataFrame(edges, "src bigint, dst bigint, src_weight bigint"),
        edges_per_task=45,
    )
    assert_df_rows(followers_df, [(node,) for node in adjacency if node not in leaders])


def test_long_chain_converges_in_few_iterations(spark, caplog):
    edges_df = spark.range(2_000).selectExpr(
        "id AS src", "id + 1 AS dst", "0L AS src_weight", "id = 0 AS from_root"
    )
    with caplog.at_level("DEBUG", "namelink.operators.graph"):
        assert_df_rows(
            shortest_path_lengths(edges_df, edges_per_task=1_200),
            [(node, node) for node in range(2_001)],
        )
        assert_df_rows(
            find_greedy_followers(edges_df, edges_per_task=1_200),
            zip(range(1, 2_001, 2)),
        )
    assert 2 <= len(caplog.records) <= 30


def test_resolve_chains_returns_terminal_node_and_distance(spark):
    edges = [(node, node + 1) for node in range(20)] + [(50, 7), (60, 61)]
    expected = [(node, 20, 20 - node) for node in range(20)] + [
        (50, 20, 14),
        (60, 61, 1),
    ]
    assert_df_rows(
        resolve_chains(spark.createDataFrame(edges, "src bigint, dst bigint")), expected
    )
