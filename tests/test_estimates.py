"""Compare the approximate operators with exact counts."""

from collections import Counter
from itertools import pairwise

import pytest

from edgeloom import Graph
from edgeloom.jobs import patterns, patterns_sql, profiling, routes
from edgeloom.operators import reach_sketches
from tests import brute_force
from tests.support import collect_by_id, load_course_catalog, make_graph, run_sql


@pytest.fixture(scope="module")
def distances(tables):
    return brute_force.distances(*load_course_catalog(tables))


def test_approx_unlock_counts(spark, tables, distances):
    exact = {course: len(reachable) - 1 for course, reachable in distances.items()}
    assert collect_by_id(routes.approx_unlock_counts(spark, tables)) == pytest.approx(
        exact, rel=0.05
    )


def test_approx_hop_distribution(spark, tables, distances):
    pair_counts = Counter(
        hops for reachable in distances.values() for hops in reachable.values()
    )
    exact = {
        limit: sum(pair_counts[hops] for hops in range(1, limit + 1))
        for limit in range(1, 11)
    }
    assert collect_by_id(
        routes.approx_hop_distribution(spark, tables)
    ) == pytest.approx(exact, rel=0.02)


def test_high_cardinality_reach_estimate_converges_on_cycle(spark):
    cycle_edges = make_graph(spark, list(pairwise([*range(10), 0]))).edges
    leaf_edges = spark.range(10, 30_010).selectExpr("id % 10 AS src", "id AS dst")
    estimates_df = reach_sketches.estimate_reach(
        Graph(spark.range(30_010), cycle_edges.union(leaf_edges))
    )
    exact = dict.fromkeys(range(10), 30_009)
    assert collect_by_id(estimates_df.where("reach <> 0")) == pytest.approx(
        exact, rel=0.05
    )


def test_approx_triangle_total(spark, tables):
    _, rows = run_sql(tables, patterns_sql.CLUSTERING_COEFFICIENTS)
    wedges = sum(row[1] * (row[1] - 1) // 2 for row in rows)
    triangles = sum(row[2] for row in rows) // 3
    (result,) = patterns.approx_triangle_total(spark, tables).collect()
    assert tuple(result) == (wedges, triangles, pytest.approx(3 * triangles / wedges))


def test_approx_hub_courses(spark, tables):
    _, rows = run_sql(
        tables, "SELECT from_node FROM prereqs WHERE from_node IS NOT NULL"
    )
    exact = Counter(node for (node,) in rows)
    hubs = collect_by_id(profiling.approx_hub_courses(spark, tables))
    assert (
        hubs.keys()
        >= {node for node, n in exact.items() if n >= 0.007 * len(rows)}
        != set()
    )
    assert all(exact[node] >= 0.006 * len(rows) for node in hubs)
    assert hubs == pytest.approx(
        {node: exact[node] for node in hubs}, abs=0.001 * len(rows)
    )
