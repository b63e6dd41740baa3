import pytest
from pyspark.sql import functions as F

from edgeloom import Graph, GraphError
from edgeloom.operators import indexing
from edgeloom.operators.messages import aggregate_messages
from edgeloom.sources.tables import load_course_graph, read_table
from tests.support import collect_by_id, frame, make_graph, collect_sorted_rows


def test_key_columns_must_exist_and_have_same_type(spark):
    vertices = frame(spark, [(1,)], "id BIGINT")
    with pytest.raises(GraphError, match="'dst'"):
        Graph(vertices, frame(spark, [], "src BIGINT, dest BIGINT"))
    with pytest.raises(GraphError, match="one type"):
        Graph(vertices, frame(spark, [], "src BIGINT, dst STRING"))


def test_key_columns_can_be_renamed_and_swapped(spark):
    graph = Graph.from_tables(
        frame(spark, [(1,), (2,)], "Node BIGINT"),
        frame(spark, [(1, 2)], "src BIGINT, dst BIGINT"),
        id_column="node",
        src_column="dst",
        dst_column="src",
    )
    assert collect_sorted_rows(graph.edges.select("src", "dst")) == [(2, 1)]
    assert collect_sorted_rows(graph.reverse().edges.select("src", "dst")) == [(1, 2)]


def test_loads_tables_from_session_catalog(spark, sample_tables):
    read_table(spark, sample_tables, "courses").createOrReplaceTempView("modules")
    read_table(spark, sample_tables, "prereqs").createOrReplaceTempView("module_links")
    graph = load_course_graph(spark, None, "modules", "module_links")
    assert (
        graph.edges.count() == load_course_graph(spark, sample_tables).edges.count() > 0
    )


def test_drops_edges_with_null_or_unknown_endpoints(spark):
    graph = make_graph(spark, [(1, 2), (1, 2), (1, 9), (None, 2), (3, 3)], [1, 2, 3, 4])
    assert collect_sorted_rows(graph.edges) == [(1, 2), (1, 2), (3, 3)]
    assert collect_sorted_rows(graph.filter_vertices("id > 1").edges) == [(3, 3)]
    assert collect_sorted_rows(graph.drop_isolated_vertices().vertices) == [
        (1,),
        (2,),
        (3,),
    ]


def test_annotate_rejects_column_name_collision(spark):
    vertices = frame(spark, [(1, "Title")], "id BIGINT, Label STRING")
    graph = Graph(vertices, frame(spark, [], "src BIGINT, dst BIGINT"))
    with pytest.raises(GraphError, match="label"):
        graph.annotate(frame(spark, [(1, 1)], "id BIGINT, label BIGINT"))


def test_aggregate_messages_exposes_both_endpoints_and_skips_nulls(spark):
    graph = make_graph(
        spark, [(1, 2, 10), (1, 2, None), (3, 3, 100)], [1, 2, 3, 4], "cost INT"
    )
    sums_df = aggregate_messages(
        graph, F.sum("msg"), to_src="edge.cost + dst.id", to_dst=F.col("src.id")
    )
    assert collect_by_id(sums_df) == {1: 12, 2: 2, 3: 106}
    with pytest.raises(ValueError, match="to_src"):
        aggregate_messages(graph, "sum(msg)")


def test_dictionaries_are_fitted_per_column_and_encode_new_rows(spark):
    schema = "src STRING, dst STRING"
    dictionaries = indexing.fit_dictionaries(
        frame(spark, ["ab", "bc"], schema), ["src", "dst"]
    )
    indexed_df = indexing.apply_dictionaries(
        frame(spark, ["bb", ("z", None)], schema), dictionaries
    )
    assert collect_sorted_rows(indexed_df) == [
        ("b", "b", 0, 1),
        ("z", None, None, None),
    ]
