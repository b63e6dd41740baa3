import random
import re
from itertools import pairwise

import pytest

from edgeloom import GraphError
from edgeloom.jobs.routes import shortest_paths_between
from edgeloom.operators import paths, reachability
from edgeloom.operators.longest_paths import longest_paths
from tests import brute_force
from tests.support import (
    collect_by_id,
    make_graph,
    sort_rows,
    get_executed_plan,
    random_edges,
    collect_sorted_rows,
    write_tables,
)

DIAMOND_EDGES = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 4), (4, 5)]


def test_shortest_paths_returns_one_path_per_parallel_edge(spark):
    rows = paths.shortest_paths(
        make_graph(spark, DIAMOND_EDGES), "id = 1", "id >= 4"
    ).collect()
    assert sorted(row.path for row in rows) == [[1, 2, 4], [1, 3, 4], [1, 3, 4]]


def test_bfs_returns_only_zero_hop_path_when_source_is_target(spark):
    result_df = paths.bfs(make_graph(spark, DIAMOND_EDGES), "id <= 2", "id >= 2")
    assert result_df.columns == ["from", "to"]
    assert collect_sorted_rows(result_df) == [((2,), (2,))]


@pytest.mark.parametrize(
    ("source", "target", "max_hops"), [(5, 1, None), (1, 5, 2), (1, 9, None)]
)
def test_bfs_returns_no_rows_when_no_path_exists(spark, source, target, max_hops):
    result_df = paths.bfs(
        make_graph(spark, DIAMOND_EDGES), f"id = {source}", f"id = {target}", max_hops
    )
    assert (result_df.columns, result_df.collect()) == (["from", "to"], [])


def test_shortest_paths_handles_long_paths(spark):
    graph = make_graph(spark, [*pairwise(range(15)), (9, 2)])
    (row,) = paths.shortest_paths(graph, "id = 0", "id = 14").collect()
    assert (row.hops, row.path) == (14, list(range(15)))


def test_shortest_paths_job_prunes_columns_and_stops_at_target(
    spark, tmp_path, monkeypatch
):
    courses = [(n, None, {0: "HYDR 101", 2: "HYDR 690"}.get(n)) for n in range(9)]
    tables = write_tables(tmp_path, courses=courses, prereqs=pairwise(range(9)))
    plans = []
    saved_row_counts = []
    materialize = paths.materialize
    save = paths.save

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    def save_spy(df, **metrics):
        saved_row_counts.append(df.count())
        return save(df, **metrics)

    monkeypatch.setattr(paths, "materialize", materialize_spy)
    monkeypatch.setattr(paths, "save", save_spy)
    assert collect_sorted_rows(shortest_paths_between(spark, tables)) == [
        (0, 2, 2, "0>1>2")
    ]
    assert saved_row_counts == [2, 3]
    assert set(re.findall(r"struct<(from_node.*)>", "\n".join(plans))) == {
        "from_node:bigint,to_node:bigint"
    }


def test_cheapest_paths(spark):
    rng = random.Random(5)
    edges = [(*edge, rng.choice([0, 0, 1, 2, 9])) for edge in random_edges(5, 80, 170)]
    edges += [
        (0, 120, 50),
        (0, 100, 1),
        *((a, b, 1) for a, b in pairwise(range(100, 124))),
    ]
    expected = dict.fromkeys([0, 1], (0, 0, None))
    for _ in edges:
        for src, dst, cost in edges:
            if src in expected:
                candidate = (expected[src][0] + cost, expected[src][1] + 1, src)
                expected[dst] = min(candidate, expected.get(dst, candidate))
    result_df = paths.cheapest_paths(
        make_graph(spark, edges, attributes="cost INT"), "id < 2", "cost"
    )
    assert collect_by_id(result_df) == expected


@pytest.mark.parametrize("cost", [None, -0.5, float("nan")])
def test_cheapest_paths_rejects_invalid_costs(spark, cost):
    graph = make_graph(spark, [(1, 2, 0.5), (1, 2, cost)], attributes="cost DOUBLE")
    with pytest.raises(GraphError, match="cost"):
        paths.cheapest_paths(graph, "id = 1", "cost")


@pytest.mark.usefixtures("as_if_large")
def test_nearest_targets_with_a_hub(spark):
    ids = range(70)
    edges = random_edges(6, 70, 120, hub_share=0.2)
    candidates = {
        vertex: [
            (hops, target) for target, hops in distances.items() if target % 10 == 3
        ]
        for vertex, distances in brute_force.distances(ids, edges).items()
    }
    result_df = paths.nearest_targets(make_graph(spark, edges, ids), "id % 10 = 3")
    assert collect_by_id(result_df) == {
        vertex: min(targets) for vertex, targets in candidates.items() if targets
    }


@pytest.mark.parametrize("max_piece_edges", [3, 1000])
def test_longest_paths_flags_only_vertices_in_or_downstream_of_cycles(
    spark, max_piece_edges
):
    edges = [*pairwise(range(20)), (0, 19), (30, 1)]
    edges += [(5, 40), (40, 41), (41, 40), (41, 42), (50, 50)]
    graph = make_graph(spark, edges, [*range(20), 30, 31, 40, 41, 42, 50])
    assert collect_by_id(longest_paths(graph, max_piece_edges)) == {
        **{vertex: (False, vertex, vertex - 1) for vertex in range(1, 20)},
        **dict.fromkeys([0, 30, 31], (False, 0, None)),
        **dict.fromkeys([40, 41, 42, 50], (True, None, None)),
    }


@pytest.mark.parametrize("edges", [random_edges(7, 50, 70), list(pairwise(range(200)))])
def test_transitive_closure(spark, edges):
    ids = {vertex for edge in edges for vertex in edge}
    expected = [
        (src, dst, hops)
        for src, distances in brute_force.distances(ids, edges).items()
        for dst, hops in distances.items()
        if hops
    ]
    assert collect_sorted_rows(
        reachability.transitive_closure(make_graph(spark, edges))
    ) == sort_rows(expected)


def test_redundant_edges_report_min_intermediate_and_removal_preserves_reachability(
    spark,
):
    ids = range(40)
    edges = [tuple(sorted(edge)) for edge in random_edges(8, 40, 90, hub_share=0.1)]
    edges += [(dst, src) for src, dst in edges[10:13]]
    distances = brute_force.distances(ids, edges)

    def strictly_precedes(src, dst):
        return dst in distances[src] and src not in distances[dst]

    intermediates = {
        (a, b): [v for v in ids if strictly_precedes(a, v) and strictly_precedes(v, b)]
        for a, b in edges
    }
    rows = collect_sorted_rows(
        reachability.redundant_edges(make_graph(spark, edges, ids))
    )
    assert rows == sort_rows(
        (*pair, min(vertices)) for pair, vertices in intermediates.items() if vertices
    )

    reduced_distances = brute_force.distances(
        ids, set(edges) - {row[:2] for row in rows}
    )
    assert all(
        reduced_distances[vertex].keys() == distances[vertex].keys() for vertex in ids
    )
