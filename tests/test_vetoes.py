"""Constrained union-find yields the same clusters as a sequential reference, whether or not a group fits one task."""

import itertools
import random

import pytest

from namelink.operators.vetoes import _settle, constrained_union_find
from namelink.session import materialize
from tests.brute_force.queries import cluster_with_vetoes
from tests.brute_force.text import group_by
from tests.support import collect_rows


def collect_clusters(spark, links, vetoes, links_per_task):
    ordered_links = [(0, *link, order) for order, link in enumerate(links)]
    clusters_df = constrained_union_find(
        materialize(
            spark.createDataFrame(
                ordered_links, "group long, src long, dst long, turn long"
            )
        ),
        materialize(
            spark.createDataFrame(
                [(0, *veto) for veto in vetoes], "group long, src long, dst long"
            )
        ),
        links_per_task,
    )
    return {
        frozenset(node for node, _ in rows)
        for rows in group_by(collect_rows(clusters_df), lambda row: row[1]).values()
    }


@pytest.mark.parametrize("links_per_task", [80, 1_000])
def test_random_graph_clusters_match_reference(spark, links_per_task):
    pairs = random.Random(3).sample(
        list(itertools.combinations(range(2**60, 2**60 + 200), 2)), 620
    )
    links, vetoes = pairs[:500], pairs[500:]
    assert collect_clusters(
        spark, links, vetoes, links_per_task
    ) == cluster_with_vetoes(links, vetoes)


def test_long_chain_is_split_at_last_processed_link(spark):
    links = [(node, node + 1) for node in [*range(700), *range(701, 2_000), 700]]
    assert collect_clusters(spark, links, [(0, 2_000)], 1_000) == {
        frozenset(range(701)),
        frozenset(range(701, 2_001)),
    }


def test_vetoes_count_toward_per_task_limit(spark, monkeypatch):
    input_sizes = []

    def settle_spy(links_df, vetoes_df, links_per_task):
        input_sizes.append(links_df.count() + vetoes_df.count())
        return _settle(links_df, vetoes_df, links_per_task)

    monkeypatch.setattr("namelink.operators.vetoes._settle", settle_spy)
    links = random.Random(4).sample([(node, node + 1) for node in range(40)], 40)
    vetoes = [(a, b) for a, b in itertools.combinations(range(41), 2) if b - a > 6]
    assert collect_clusters(spark, links, vetoes, 300) == cluster_with_vetoes(
        links, vetoes
    )
    assert max(input_sizes) <= 300 < len(vetoes)
