import random
from itertools import pairwise

import pyarrow as pa
import pytest

from edgeloom.jobs.connectivity import strong_components
from edgeloom.operators import components
from edgeloom.operators.components import connected_components
from edgeloom.operators.pieces import MAX_SUBGRAPH_EDGES, split_by_component
from edgeloom.plans import sizing
from edgeloom.plans.workspace import save
from tests import brute_force
from tests.support import (
    collect_by_id,
    make_graph,
    random_edges,
    collect_sorted_rows,
    spark_settings,
    write_tables,
)


def with_string_ids(edges):
    return [(f"v{src}", f"v{dst}") for src, dst in edges]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hub_share", [0.0, 0.2])
def test_weak_components_across_many_tasks(spark, hub_share):
    ids = range(600)
    edges = random_edges(1, 600, 520, hub_share)
    labels = collect_by_id(connected_components(make_graph(spark, edges, ids)))
    assert labels == brute_force.weak_components(ids, edges)


@pytest.mark.usefixtures("as_if_large")
def test_long_path_with_string_ids_is_one_component(spark):
    path = random.Random(2).sample(range(2000), 2000)
    labels = collect_by_id(
        connected_components(make_graph(spark, with_string_ids(pairwise(path))))
    )
    assert labels == {f"v{vertex}": "v0" for vertex in path}


@pytest.mark.usefixtures("as_if_large")
def test_oversized_range_partition_is_merged_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_ROWS", sizing.MIN_TASK_ROWS)
    ids, edges = range(150), random_edges(3, 140, 600)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        labels = collect_by_id(connected_components(make_graph(spark, edges, ids)))
    assert labels == brute_force.weak_components(ids, edges)


def test_split_by_component_separates_subgraphs_over_edge_limit(spark):
    edges = [(1, 2), (3, 2), (7, 7), (10, 11), (11, 12), (12, 13)]
    subgraphs = split_by_component(save(make_graph(spark, edges).edges), max_edges=2)
    assert collect_sorted_rows(subgraphs.small.select("src", "dst", "piece")) == [
        (1, 2, 1),
        (3, 2, 1),
        (7, 7, 7),
    ]
    assert collect_sorted_rows(subgraphs.large.frame.select("src", "dst")) == edges[3:]


def test_small_input_is_batched_by_component_across_tasks(spark):
    saved_edges = save(spark.range(3_000).selectExpr("id AS src", "id ^ 1 AS dst"))
    subgraphs = split_by_component(saved_edges, MAX_SUBGRAPH_EDGES)
    sizes_df = subgraphs.finish_small(
        lambda edges: pa.table({"size": [len(edges)]}), "size BIGINT"
    )
    rows = sizes_df.selectExpr("size", "spark_partition_id() AS task").collect()
    assert sum(row.size for row in rows) == 3_000
    assert max(row.size for row in rows) < 1_000
    assert len({row.task for row in rows}) > 1


def test_strong_components_job_labels_component_over_edge_limit(spark, tmp_path):
    rng, ids = random.Random(3), range(6_000)
    cycles = [rng.sample(ids, len(ids)) for _ in range(4)]
    edges = [edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])]
    assert len(set(edges)) > MAX_SUBGRAPH_EDGES
    edges += [(-1, 5), (7, -2), (-2, -3), (-3, -2)]
    tables = write_tables(
        tmp_path, courses=[(n,) for n in range(-3, 6_000)], prereqs=edges
    )
    labels = collect_by_id(strong_components(spark, tables).select("id", "component"))
    assert labels == dict.fromkeys(ids, 0) | {-1: -1, -2: -3, -3: -3}
