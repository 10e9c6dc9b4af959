"""Test that computing hop distances in a large graph shuffles each edge a few times, not on every iteration."""

import pytest

from namelink.operators import graph
from tests.brute_force import text
from tests.support import assert_df_rows
from tests.test_graph import build_adjacency

ROOTS = range(0, 1_200, 10)
SQUARE_EDGES = [
    (root + a, root + b)
    for root in ROOTS
    for a, b in ((0, 1), (0, 2), (1, 2), (1, 3), (2, 3))
]
TAIL_EDGES = [(3, 5_000), *[(node, node + 1) for node in range(5_000, 5_010)]]
UNREACHABLE_EDGES = [(9_000, 9_001)]


@pytest.mark.parametrize("tail", [[], TAIL_EDGES])
def test_bundles_only_edges_remaining_after_wide_bfs_levels(
    spark, monkeypatch, without_broadcast, tail
):
    adjacency = build_adjacency(SQUARE_EDGES + tail + UNREACHABLE_EDGES)
    bundled_counts = []
    original_bundle = graph._bundle
    monkeypatch.setattr(
        graph,
        "_bundle",
        lambda df, size: bundled_counts.append(df.count()) or original_bundle(df, size),
    )
    edges_df = spark.createDataFrame(
        [(a, b, a in ROOTS) for a in adjacency for b in adjacency[a]],
        ["src", "dst", "from_root"],
    )
    expected = [
        item
        for root in ROOTS
        for item in text.compute_hop_distances(root, adjacency).items()
    ]
    assert_df_rows(graph.shortest_path_lengths(edges_df, edges_per_task=100), expected)
    assert bundled_counts[0] <= 2 * len(tail + UNREACHABLE_EDGES)
