import pytest

from edgeloom import Graph, GraphError
from edgeloom.jobs.patterns import prerequisite_pattern_audit
from edgeloom.operators.motifs import chain, cycle, find
from edgeloom.plans.workspace import materialize
from edgeloom.sources.tables import load_course_graph
from tests import brute_force, support
from tests.support import (
    collect_by_id,
    make_graph,
    sort_rows,
    get_executed_plan,
    random_edges,
    collect_sorted_rows,
    spark_settings,
)

IDS = range(12)
RAW_EDGES = random_edges(9, 14, 48, hub_share=0.25)
EDGES = [edge for edge in RAW_EDGES if max(edge) in IDS]

PATTERNS = {
    "chain": chain(4),
    "loop": cycle(1),
    "mutual": cycle(2),
    "circle": cycle(3),
    "square": cycle(4),
    "two triangles": [*cycle(3), ("b", "bd", "d"), ("c", "cd", "d")],
    "parallel": [("a", "first", "b"), ("a", "second", "b")],
    "meeting": [("a", "ac", "c"), ("b", "bc", "c")],
    "tail with a loop": [
        ("b", "bb", "b"),
        ("c", "cd", "d"),
        ("b", "bc", "c"),
        ("d", "dd", "d"),
    ],
}


@pytest.fixture
def graph(spark):
    """Return a multigraph with sequential edge ids, plus dangling edges with unknown endpoints."""
    valid_edges = [(*edge, edge_id) for edge_id, edge in enumerate(EDGES)]
    dangling_edges = [(*edge, -1) for edge in RAW_EDGES if edge not in EDGES]
    return make_graph(spark, valid_edges + dangling_edges, IDS, "id INT")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", PATTERNS)
def test_find_returns_all_matching_walks(graph, name):
    matches_df = find(graph, PATTERNS[name])
    expected = brute_force.matches(PATTERNS[name], EDGES)
    assert matches_df.columns == list(expected[0])
    ids_df = matches_df.select(*[f"{column}.id" for column in matches_df.columns])
    assert collect_sorted_rows(ids_df) == sort_rows(
        tuple(match.values()) for match in expected
    )


@pytest.mark.parametrize("pattern", [chain(3), cycle(3)])
def test_find_with_predicates_and_distinct_vertices(graph, pattern):
    matches_df = find(
        graph, pattern, where={"c": "id < 4", "a": "id > 1"}, distinct_vertices=True
    )
    triples = [(m["a"], m["b"], m["c"]) for m in brute_force.matches(pattern, EDGES)]
    expected = [
        (a, b, c) for a, b, c in triples if c < 4 and a > 1 and len({a, b, c}) == 3
    ]
    assert expected
    assert collect_sorted_rows(matches_df.select("a.id", "b.id", "c.id")) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("pattern", "complaint"),
    [
        ([], "at least one"),
        ([("a", "e", "b"), ("c", "f", "d")], "connected"),
        ([("a", "e", "b"), ("b", "e", "c")], "own name"),
        ([("a", "A", "b")], "own name"),
        ([("a", "a b", "b")], "letter"),
    ],
)
def test_find_rejects_invalid_patterns(graph, pattern, complaint):
    with pytest.raises(GraphError, match=complaint):
        find(graph, pattern)


def test_find_supports_predicate_pushdown_and_column_pruning(spark, sample_tables):
    matches_df = find(load_course_graph(spark, sample_tables), chain(3))
    plan = get_executed_plan(matches_df.where("c.code = 'HYDR 690'").select("a.id"))
    assert "EqualTo(code,HYDR 690)" in plan
    assert "label" not in plan
    assert "effort" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_predicates_are_pushed_down_through_salted_joins(spark, sample_tables):
    matches_df = find(load_course_graph(spark, sample_tables), chain(5))
    filtered_df = matches_df.where(
        "e.code = 'HYDR 690' AND ab.relationship_type = 'ADVISED'"
    )
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(filtered_df.select("a.id"))
    assert "_salt" in plan
    assert "EqualTo(code,HYDR 690)" in plan
    assert "EqualTo(relationship_type,ADVISED)" in plan
    assert "effort" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_audit_handles_self_loops_duplicates_and_dangling_edges(spark, tmp_path):
    courses = [(1,), (2, None, "HYDR 690"), (3,), (4,), (None,)]
    dangling_edges = [(9, 9), (1, 9), (9, 1), (None, 1), (1, None), (None, None)]
    edges = [(1, 2), (1, 2), (2, 1), (3, 3), (4, 3), *dangling_edges]
    tables = support.write_tables(tmp_path, courses=courses, prereqs=edges)
    assert collect_by_id(prerequisite_pattern_audit(spark, tables)) == {
        "chain2": (5, 3),
        "chain3": (6, 3),
        "chain4": (8, 3),
        "chain5": (10, 3),
        "chain6": (14, 3),
        "chain5_to_target": (4, 1),
        "cycle2": (5, 3),
        "cycle3": (1, 1),
    }


def test_audit_counts_cycles_for_each_duplicate_course_row(spark, tmp_path):
    tables = support.write_tables(
        tmp_path, courses=zip([1, 2, 2]), prereqs=[(1, 2), (2, 1)]
    )
    audit = collect_by_id(prerequisite_pattern_audit(spark, tables))
    assert (audit["chain3"], audit["cycle2"]) == ((2, 2), (4, 2))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("edges", [[], [(1, 2)]])
def test_audit_reports_zero_counts_without_long_chains(spark, tmp_path, edges):
    tables = support.write_tables(tmp_path, courses=zip([1, 2]), prereqs=edges)
    audit = collect_by_id(prerequisite_pattern_audit(spark, tables))
    assert audit.pop("chain2") == (len(edges), len(edges))
    assert list(audit.values()) == [(0, 0)] * 7


@pytest.fixture
def spindle(spark):
    """Yield a graph linking one source to one sink directly and via 5,000 two-hop paths."""
    spoke_edges = spark.range(5_000).selectExpr(
        "stack(2, -1L, id, id, -2L) AS (src, dst)"
    )
    edges = materialize(spoke_edges.union(make_graph(spark, [(-1, -2)]).edges))
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield Graph(spark.range(-2, 5_000), edges, checked=True)


@pytest.mark.usefixtures("as_if_large")
def test_partial_matches_between_hubs_are_salted_before_closing_join(spark, spindle):
    pairs_df = make_graph(spark, [(-1, -2), (-1, 7)]).edges
    salt_counts = collect_by_id(
        pairs_df.select("dst", spindle.hubs.anywhere.salt_count("src", "dst"))
    )
    assert salt_counts[-2] >= 16 and salt_counts[7] == 1
    assert (
        find(spindle, [("a", "ab", "b"), ("b", "bc", "c"), ("a", "ac", "c")]).count()
        == 5_000
    )
