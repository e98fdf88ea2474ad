"""Tests for the graph algorithms on cyclic graphs and long chains."""

import random

import pytest

from modelcensus.operators import graph
from modelcensus.sources.scratch import materialize
from tests.support import graphs
from tests.support.compare import table, values

EDGE_SCHEMA = "src int, dst int"
CHAIN_LENGTH = 70


def make_cyclic_graph() -> set[tuple[int, int]]:
    """Build a graph with a hub, two cycles and a self-loop. Most edges go to nearby lower IDs."""
    rng = random.Random(7)
    edges = {
        (n, n - rng.randint(1, 6))
        for n in range(6, 60)
        for _ in range(rng.randint(0, 2))
    }
    edges |= {(n, 0) for n in range(60, 80)}
    return edges | {
        (50, 51),
        (51, 52),
        (52, 50),
        (90, 91),
        (91, 90),
        (92, 90),
        (92, 3),
        (95, 95),
    }


def make_shuffled_chain() -> set[tuple[int, int]]:
    node_ids = random.Random(7).sample(range(CHAIN_LENGTH), CHAIN_LENGTH)
    return set(zip(node_ids, node_ids[1:], strict=False))


@pytest.fixture
def edges() -> set[tuple[int, int]]:
    """Return the edges of a cyclic graph and of a long chain disconnected from it."""
    return make_cyclic_graph() | {
        (src + 100, dst + 100) for src, dst in make_shuffled_chain()
    }


@pytest.fixture
def nodes(edges) -> set[int]:
    return {node for edge in edges for node in edge}


@pytest.fixture(autouse=True)
def far_fewer_iterations_than_the_chain_is_long(monkeypatch):
    calls = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    yield
    assert len(calls) <= CHAIN_LENGTH / 5


def test_find_roots_returns_root_and_depth(spark, edges, nodes):
    parents = dict.fromkeys(nodes) | dict(sorted(edges)) | {1: 999}
    roots_df = graph.find_roots(table(spark, parents.items(), "node int, parent int"))
    assert values(roots_df) == [
        (node, *graphs.find_root_and_depth(parents, node)) for node in sorted(parents)
    ]


def test_all_pairs_shortest_paths(spark, edges):
    adjacency = graphs.build_adjacency_list(edges)
    expected = [
        (src, dst, hops)
        for src in adjacency
        for dst, hops in graphs.compute_hop_distances(adjacency, src).items()
    ]
    paths_df = graph.all_pairs_shortest_paths(table(spark, edges, EDGE_SCHEMA))
    assert values(paths_df) == sorted(path for path in expected if path[2])


def test_connected_components(spark, edges, nodes):
    expected = [
        (node, min(members))
        for node, members in graphs.find_connected_components(nodes, edges).items()
    ]
    components_df = graph.connected_components(table(spark, edges, EDGE_SCHEMA))
    assert values(components_df) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_longest_paths(spark, edges, nodes):
    levels = graphs.compute_topological_levels(nodes, edges)
    paths_df = graph.longest_paths(table(spark, edges, EDGE_SCHEMA))
    assert values(paths_df) == [
        (node, levels.get(node)) for node in sorted(graphs.build_adjacency_list(edges))
    ]


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank(spark, edges, nodes, iterations):
    nodes = nodes | {500}
    nodes_df = table(spark, [(node,) for node in nodes], "node int")
    scores = dict(
        values(graph.page_rank(nodes_df, table(spark, edges, EDGE_SCHEMA), iterations))
    )
    assert scores == pytest.approx(
        graphs.compute_page_rank(nodes, edges, iterations), rel=1e-12
    )
    assert sum(scores.values()) == pytest.approx(1)
