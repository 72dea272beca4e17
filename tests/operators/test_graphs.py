import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from farelake.operators.communities import detect_communities
from farelake.operators.components import connected_components
from farelake.operators.walks import compute_pagerank, shortest_paths
from tests.support.compare import to_sorted_tuples


def test_connected_components_finds_chains_and_stars_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(6).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((n, 999) for n in range(500, 900)),
        (7, 7),
        (2000, 2000),
        (1001, 1000),
        (1000, 1001),
    ]

    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), links_per_task=10
    )
    star = [(n, 500) for n in (*range(500, 900), 999)]
    assert to_sorted_tuples(components_df) == [
        *((n, 0) for n in range(100)),
        *star,
        (1000, 1000),
        (1001, 1000),
    ]


def test_shortest_paths_finds_multi_hop_paths(spark):
    edges = [
        *((n, n + 1, 1) for n in range(11)),
        (0, 11, 12),
        (0, 2, 2),
        (11, 0, 1),
        (50, 0, 1),
    ]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, ["source", "target", "length"]), spark.range(1)
    )
    assert to_sorted_tuples(paths_df) == [
        (0, 0, 0),
        (1, 1, 1),
        *((n, n, n - 1) for n in range(2, 12)),
    ]


def test_pagerank_teleports_from_self_loops_and_dangling_nodes(spark):
    edges_df = spark.createDataFrame(
        [("loop", "loop", 4), ("start", "end", 1)], ["source", "target", "weight"]
    )
    visits = {"loop": 1 / 0.15, "start": 1, "end": 1.85}
    expected = {node: count / sum(visits.values()) for node, count in visits.items()}
    assert dict(to_sorted_tuples(compute_pagerank(edges_df))) == pytest.approx(
        expected, rel=1e-9
    )


def test_loosely_connected_cliques_form_separate_communities(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, 10, 1), (11, 20, 1), (30, 30, 2)]

    members = defaultdict(list)
    for node, community in to_sorted_tuples(
        detect_communities(spark.createDataFrame(edges, ["source", "target", "weight"]))
    ):
        members[community].append(node)
    assert sorted(members.values()) == [*map(list, cliques), [30]]
