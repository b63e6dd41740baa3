"""Scalability tests for intermediate table sizes, shuffles and per-task memory.

Also checks that each operator's small- and large-input code paths give the same results.
"""

from itertools import pairwise

import pyarrow as pa
import pytest
from edgeloom.jobs.patterns import prerequisite_pattern_audit
from edgeloom.markov import long_run, matrix
from edgeloom.models import links
from edgeloom.operators import components, motif_counts, piece_search, reachability
from edgeloom.operators.betweenness import betweenness
from edgeloom.operators.paths import nearest_targets
from edgeloom.operators.pieces import SubgraphSplit
from edgeloom.operators.reach_sketches import estimate_reach
from edgeloom.operators.schedules import schedules
from edgeloom.plans import sizing, workspace
from tests import brute_force, support
from tests.support import (
    assert_same_rows,
    collect_by_id,
    frame,
    make_graph,
    sort_rows,
    collect_sorted_rows,
    spark_settings,
)

# Three chains from one hub, with about ten times as many reachable pairs as edges.
FAN_OUT_EDGES = [
    edge
    for start in (100, 200, 300)
    for edge in pairwise([0, *range(start, start + 20)])
]

# Two subgraphs with cycles and transitive edges under one hub. Only the second fits MIXED_LIMIT.
MIXED_EDGES = [
    (0, 1),
    (0, 4),
    (1, 2),
    (1, 3),
    (2, 4),
    (3, 4),
    (1, 4),
    (3, 5),
    (5, 3),
    (5, 5),
]
MIXED_EDGES += [(0, 12), (12, 11), (11, 12), (11, 13), (0, 13), (0, 13)]
MIXED_IDS = [*range(7), 11, 12, 13]
MIXED_LIMIT = 7

CELLS_SCHEMA = "src BIGINT, dst BIGINT, value DOUBLE"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def saved(monkeypatch):
    """Capture the intermediate tables written during the test."""
    tables, saved_cls = [], workspace.Saved

    def record_table(*fields):
        tables.append(table := saved_cls(*fields))
        return table

    monkeypatch.setattr(workspace, "Saved", record_table)
    return tables


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the initial physical plan of each intermediate table written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_observe = dataframe_cls.observe

    def record_plan(df, *args):
        plan = df._jdf.queryExecution().executedPlan()
        plans.append(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
        return original_observe(df, *args)

    monkeypatch.setattr(dataframe_cls, "observe", record_plan)
    return plans


def iter_plan_nodes(plan, across_shuffles=True):
    """Yield physical plan nodes, staying in the root's stage if ``across_shuffles`` is false."""
    yield plan
    for child in (plan.children().apply(i) for i in range(plan.children().size())):
        if across_shuffles or child.nodeName() != "Exchange":
            yield from iter_plan_nodes(child, across_shuffles)


def test_betweenness_does_not_materialize_reachable_pairs(spark, saved, monkeypatch):
    monkeypatch.setattr(piece_search, "_BLOCK_STEPS", 50)
    ids = {vertex for edge in FAN_OUT_EDGES for vertex in edge}
    assert collect_by_id(
        betweenness(make_graph(spark, FAN_OUT_EDGES))
    ) == brute_force.betweenness(ids, FAN_OUT_EDGES)
    assert max(table.rows for table in saved) <= len(FAN_OUT_EDGES)


def test_betweenness_and_closure_on_small_and_large_subgraphs(spark):
    graph = make_graph(spark, MIXED_EDGES, MIXED_IDS)
    expected_scores = brute_force.betweenness(MIXED_IDS, MIXED_EDGES)
    assert collect_by_id(betweenness(graph, MIXED_LIMIT)) == pytest.approx(
        expected_scores, rel=1e-9, abs=0
    )
    distances = brute_force.distances(MIXED_IDS, MIXED_EDGES)
    pairs = [
        (src, dst, hops)
        for src in distances
        for dst, hops in distances[src].items()
        if hops
    ]
    assert collect_sorted_rows(
        reachability.transitive_closure(graph, MIXED_LIMIT)
    ) == sort_rows(pairs)


def test_transitive_closure_of_path_over_edge_limit(spark):
    closure_df = reachability.transitive_closure(
        make_graph(spark, list(pairwise(range(40)))), 10
    )
    assert collect_sorted_rows(closure_df) == sort_rows(
        (a, b, b - a) for b in range(40) for a in range(b)
    )


def test_arcs_per_merge_are_bounded_at_low_parallelism(spark, monkeypatch):
    original_merge = components._merge_arcs

    def checked_merge(arcs):
        if len(arcs) > 600_000:
            raise MemoryError(f"{len(arcs)} arcs at once")
        return original_merge(arcs)

    monkeypatch.setattr(components, "_merge_arcs", checked_merge)
    monkeypatch.setattr(sizing, "MIN_TASK_ROWS", 10**9)
    edges = spark.range(400_000).selectExpr("id AS src", "id - id % 10 AS dst")
    labels_df = components.label_weak_components(workspace.save(edges))
    assert labels_df.where("component = id - id % 10").count() == 400_000


def test_compare_reach_does_not_materialize_reachable_pairs(spark, saved):
    before = make_graph(spark, FAN_OUT_EDGES)
    changes = collect_by_id(
        reachability.compare_reach(before, before.filter_edges("dst <> 110"))
    )
    assert (changes[119], changes[219]) == (
        (9, 0, 11, False, False),
        (20, 0, 0, False, False),
    )
    assert max(table.rows for table in saved) <= len(FAN_OUT_EDGES)


@pytest.mark.parametrize("max_piece_edges", [MIXED_LIMIT, 100])
def test_compare_reach_on_small_and_large_subgraphs(spark, max_piece_edges):
    new_edges = sorted(
        {*MIXED_EDGES, (4, 2), (13, 11), (6, 6), (6, 1)} - {(5, 3), (12, 11), (0, 1)}
    )

    def get_ancestry(vertex, edges):
        distances = brute_force.distances(MIXED_IDS, edges)
        on_cycle = any(vertex in distances[dst] for src, dst in edges if src == vertex)
        return {ancestor for ancestor in distances if vertex in distances[ancestor]} - {
            vertex
        }, on_cycle

    expected = {}
    for vertex in MIXED_IDS:
        (old, was_on_cycle), (new, is_on_cycle) = get_ancestry(
            vertex, MIXED_EDGES
        ), get_ancestry(vertex, new_edges)
        expected[vertex] = (
            len(old & new),
            len(new - old),
            len(old - new),
            was_on_cycle,
            is_on_cycle,
        )
    graphs = [make_graph(spark, edges, MIXED_IDS) for edges in (MIXED_EDGES, new_edges)]
    assert (
        collect_by_id(reachability.compare_reach(*graphs, max_piece_edges)) == expected
    )


def test_compare_reach_has_at_most_one_sort_merge_join_per_stage(spark, written):
    before = make_graph(spark, FAN_OUT_EDGES)
    with spark_settings(spark, NO_BROADCAST_CONF):
        reachability.compare_reach(before, before.filter_edges("dst <> 110"))
    for node in (node for plan in written for node in iter_plan_nodes(plan)):
        names = [
            stage_node.nodeName()
            for stage_node in iter_plan_nodes(node, across_shuffles=False)
        ]
        assert names.count("SortMergeJoin") <= 1


def test_compare_reach_has_no_hash_aggregate_before_input_shuffle(spark, written):
    before = make_graph(spark, FAN_OUT_EDGES)
    reachability.compare_reach(before, before.filter_edges("dst <> 110"))
    shuffle = next(
        node for node in iter_plan_nodes(written[0]) if node.nodeName() == "Exchange"
    )
    assert "HashAggregate" not in [node.nodeName() for node in iter_plan_nodes(shuffle)]


@pytest.mark.usefixtures("as_if_large")
def test_compare_reach_ignores_dangling_edges_and_duplicates(spark):
    dangling_edges = [(9, 9), (9, 1), (2, 9), (None, 1), (2, None), (None, None)]
    ids = [1, 2, 3, 3, 4, None]
    before = make_graph(spark, [(1, 2), (1, 2), (2, 3), (4, 4), *dangling_edges], ids)
    after = make_graph(
        spark, [(1, 2), (2, 1), (4, 3), (4, 3), (8, 8), *dangling_edges], ids
    )
    assert collect_by_id(reachability.compare_reach(before, after)) == {
        1: (0, 1, 0, False, True),
        2: (1, 0, 0, False, True),
        3: (0, 1, 2, False, False),
        4: (0, 0, 0, True, False),
        None: (0, 0, 0, False, False),
    }
    empty_graph = make_graph(spark, [], [1])
    assert collect_by_id(reachability.compare_reach(empty_graph, empty_graph)) == {
        1: (0, 0, 0, False, False)
    }


def test_batch_size_stays_bounded_with_many_small_subgraphs(spark):
    subgraphs = SubgraphSplit(
        spark.range(4_000_000).selectExpr("id DIV 10 AS piece"), 4_000_000, None
    )
    sizes_df = subgraphs.finish_small(
        lambda edges: pa.table({"size": [len(edges)]}), "size BIGINT"
    )
    sizes = [row.size for row in sizes_df.collect()]
    assert sum(sizes) == 4_000_000
    assert max(sizes) < 60_000


def test_forecast_writes_each_step_to_separate_files(spark):
    transitions_df = frame(
        spark, [(n, (n + 1) % 30, 1.0) for n in range(30)], CELLS_SCHEMA
    )
    with spark_settings(spark, NO_BROADCAST_CONF):
        result = matrix.forecast(transitions_df, spark.range(30), moves=10)
    expected = [
        (start, n, (start + n) % 30, 1.0) for start in range(30) for n in range(1, 11)
    ]
    assert collect_sorted_rows(result) == sort_rows(expected)
    file_step_pairs = set(
        collect_sorted_rows(result.selectExpr("input_file_name()", "n"))
    )
    assert len({file for file, _ in file_step_pairs}) == len(file_step_pairs)


def test_redundant_edges_does_not_materialize_reachable_pairs(spark, saved):
    edges = [*FAN_OUT_EDGES, (0, 119), (205, 210)]
    redundant_df = reachability.redundant_edges(make_graph(spark, edges))
    assert collect_sorted_rows(redundant_df) == [(0, 119, 100), (205, 210, 206)]
    assert max(table.rows for table in saved) <= len(edges)


def test_redundant_edges_on_small_and_large_subgraphs_with_string_ids(spark):
    graph = make_graph(spark, [(f"v{src}", f"v{dst}") for src, dst in MIXED_EDGES])
    expected = [("v0", "v13", "v11"), ("v0", "v4", "v1"), ("v1", "v4", "v2")]
    assert (
        collect_sorted_rows(reachability.redundant_edges(graph, MIXED_LIMIT))
        == expected
    )


def test_schedules_do_not_materialize_rows_per_path_length(spark, saved):
    edges = [(src, dst) for dst in range(25) for src in (dst - 2, dst - 1) if src >= 0]
    schedule_df = schedules(make_graph(spark, edges), "id = 24")
    assert collect_sorted_rows(schedule_df) == sort_rows(
        (24, n, n + 1, n + 1) for n in range(25)
    )
    assert max(table.rows for table in saved) <= len(edges)


def test_schedules_on_small_and_large_subgraphs(spark):
    graph = make_graph(spark, [*MIXED_EDGES, (6, 4), (6, 13)], [*MIXED_IDS, 20])
    schedule_by_goal = {
        0: {0: (1, 1)},
        4: {
            0: (1, 1),
            1: (2, 2),
            2: (3, 3),
            3: (3, 3),
            5: (3, 3),
            6: (1, 3),
            4: (4, 4),
        },
        12: {0: (1, 1), 11: (2, 2), 12: (2, 2)},
        13: {0: (1, 1), 11: (2, 2), 12: (2, 2), 6: (1, 2), 13: (3, 3)},
        20: {20: (1, 1)},
    }
    expected = [
        (goal, n, *terms)
        for goal, schedule in schedule_by_goal.items()
        for n, terms in schedule.items()
    ]
    assert collect_sorted_rows(
        schedules(graph, "id IN (0, 4, 12, 13, 20)", MIXED_LIMIT)
    ) == sort_rows(expected)


def test_link_prediction_does_not_materialize_rows_per_scanned_entry(spark, saved):
    edges = [(src, dst) for src in range(8) for dst in range(10, 30)]
    model = links.LinkPredictor(make_graph(spark, edges), limit=5)
    assert collect_sorted_rows(
        model.suggest().where("dst = 0").select("src", "position")
    ) == [(n, n) for n in range(1, 6)]
    assert max(table.rows for table in saved) <= len(edges)


@pytest.mark.usefixtures("as_if_large")
def test_row_based_fallback_matches_array_based_suggestions(spark, monkeypatch):
    graph = make_graph(
        spark, support.random_edges(4, 40, 130, hub_share=0.25), range(40)
    )
    array_model = links.LinkPredictor(graph, limit=2)
    monkeypatch.setattr(links, "_MAX_ARRAY_DEPTH", 6)
    row_model = links.LinkPredictor(graph, limit=2)
    assert row_model.rates == array_model.rates
    assert_same_rows(row_model.suggest().collect(), array_model.suggest().collect())


def test_audit_restricts_cycle_search_to_endpoints_of_long_chains(
    spark, monkeypatch, tmp_path
):
    searched_edges = []
    original_find = motif_counts.find

    def record_search(graph, pattern):
        searched_edges.append(collect_sorted_rows(graph.edge_rows.select("src", "dst")))
        return original_find(graph, pattern)

    monkeypatch.setattr(motif_counts, "find", record_search)
    cycle_edges = [(1, 2), (2, 1), (2, 3), (3, 1)]
    acyclic_edges = [
        edge for n in range(10, 40) for edge in [(0, n), (n, n + 30), (n + 30, 1)]
    ]
    tables = support.write_tables(
        tmp_path, courses=zip(range(70)), prereqs=cycle_edges + acyclic_edges
    )
    audit = collect_by_id(prerequisite_pattern_audit(spark, tables))
    assert (audit["cycle2"], audit["cycle3"]) == ((2, 2), (3, 3))
    assert searched_edges == [cycle_edges, cycle_edges]


def test_nearest_targets_does_not_rewrite_visited_vertices(spark, saved):
    edges = [*((n, 0) for n in range(100, 200)), *((n + 1, n) for n in range(14))]
    expected = {n: (n, 0) for n in range(15)} | dict.fromkeys(range(100, 200), (1, 0))
    assert (
        collect_by_id(nearest_targets(make_graph(spark, edges), "id = 0")) == expected
    )
    assert sum(table.rows for table in saved if "route" in table.frame.columns) == len(
        expected
    )


def test_time_in_states_pass_count_is_independent_of_visit_length(spark, saved):
    pass_counts = []
    for length in (3, 30):
        ids = range(-2, length + 1)
        transitions = [
            (src, dst, 0.5) for src in range(length) for dst in (src + 1, -2)
        ]
        transitions += [(length, -1, 1.0), (-2, -2, 0.75), (-2, -1, 0.25)]
        states_df = frame(spark, zip(ids), "id BIGINT")
        initial_table_count = len(saved)
        result = long_run.time_in_states(
            states_df, frame(spark, transitions, CELLS_SCHEMA), "true", "id = -1"
        )
        assert_same_rows(
            result.collect(), brute_force.time_in_states(ids, transitions, ids, {-1})
        )
        pass_counts.append(len(saved) - initial_table_count)
    assert pass_counts[0] == pass_counts[1]


def test_estimate_reach_does_not_materialize_rows_per_level(spark, saved):
    edges = [*pairwise(range(13)), (1, 0)]
    expected = {n: 12 - n for n in range(13)} | {1: 12}
    assert collect_by_id(estimate_reach(make_graph(spark, edges))) == expected
    assert max(table.rows for table in saved) <= len(edges)
