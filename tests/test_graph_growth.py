"""Tests that materialized rows scale roughly linearly with edge count on deep graphs."""

from modelcensus.operators import graph
from modelcensus.sources.scratch import materialize
from tests.support import graphs
from tests.support.compare import table, values
from tests.support.work import stored_rows
from tests.test_graph import EDGE_SCHEMA, make_cyclic_graph


def test_shortest_paths_from_selected_sources(spark):
    edges = make_cyclic_graph()
    sources = [3, 50, 58, 59, 70, 92, 95]
    adjacency = graphs.build_adjacency_list(edges)
    expected = [
        (src, dst, hops)
        for src in sources
        for dst, hops in graphs.compute_hop_distances(adjacency, src).items()
    ]
    paths_df = graph.shortest_paths_from(
        table(spark, zip(sources), "src int"), table(spark, edges, EDGE_SCHEMA)
    )
    assert values(paths_df) == sorted(path for path in expected if path[2])


def test_shortest_paths_on_chain_avoids_transitive_closure(spark, monkeypatch):
    def count_materialized_rows(num_edges: int) -> int:
        chain_df = spark.range(num_edges).selectExpr("id AS src", "id + 1 AS dst")
        with stored_rows(monkeypatch, graph) as row_counts:
            paths_df = graph.shortest_paths_from(chain_df.filter("src = 0"), chain_df)
        assert values(paths_df) == [(0, hops, hops) for hops in range(1, num_edges + 1)]
        return sum(row_counts)

    assert count_materialized_rows(128) < 2.4 * count_materialized_rows(64)


def test_find_roots_reads_only_previous_iteration(spark, monkeypatch):
    input_table_counts = []

    def materialize_spy(df):
        input_table_counts.append(
            len({file.rpartition("/")[0] for file in df.inputFiles()})
        )
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    parent_edges = [(node, (node - 1) // 2 * 2) for node in range(40)]
    roots_df = graph.find_roots(table(spark, parent_edges, "node int, parent int"))
    assert values(roots_df) == [(node, 0, (node + 1) // 2) for node in range(40)]
    assert max(input_table_counts) == 1


def test_longest_paths_on_layered_dag_materializes_only_frontier(spark, monkeypatch):
    def measure_peak_rows(num_levels: int) -> int:
        edges = [
            (node, node // 2 * 2 - offset)
            for node in range(2, 2 * num_levels)
            for offset in (1, 2)
        ]
        with stored_rows(monkeypatch, graph) as row_counts:
            paths_df = graph.longest_paths(table(spark, edges, EDGE_SCHEMA))
        assert values(paths_df) == [
            (node, node // 2) for node in range(2, 2 * num_levels)
        ]
        return max(row_counts[1:])

    assert measure_peak_rows(10) == measure_peak_rows(5)
