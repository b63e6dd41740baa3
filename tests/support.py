"""Shared test data builders and assertion helpers."""

import math
import random
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom import Graph
from edgeloom.functions import skew
from edgeloom.plans import sizing
from edgeloom.sources.tables import SCHEMAS


def frame(spark, rows, schema):
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_tables(table_dir, **tables):
    """Write input tables as Parquet and return the directory. Short rows are padded with nulls."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{table_dir}/{name}.parquet"
        )
    return str(table_dir)


def make_graph(spark, edges, ids=None, attributes=""):
    """Build a graph from ``(src, dst, ...)`` tuples; vertex ids default to the edge endpoints."""
    ids = (
        sorted({vertex for edge in edges for vertex in edge[:2]})
        if ids is None
        else list(ids)
    )
    id_type = "STRING" if ids and isinstance(ids[0], str) else "BIGINT"
    schema = ", ".join(filter(None, [f"src {id_type}, dst {id_type}", attributes]))
    return Graph(
        frame(spark, [(i,) for i in ids], f"id {id_type}"), frame(spark, edges, schema)
    )


def random_edges(seed, vertices, edges, hub_share=0.0):
    """Generate random edges, including self-loops and duplicates.

    Each endpoint is set to vertex 0 with probability ``hub_share`` to simulate skew.
    """
    rng = random.Random(seed)

    def sample_endpoint():
        return 0 if rng.random() < hub_share else rng.randrange(vertices)

    sampled_edges = [(sample_endpoint(), sample_endpoint()) for _ in range(edges)]
    return [*sampled_edges, *sampled_edges[:3], (1, 1)]


def collect_sorted_rows(df):
    """Collect rows as sorted tuples for order-independent comparison, keeping duplicates."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_by_id(df):
    """Map the first column to the second, or to a tuple if there are multiple value columns."""
    rows = df.collect()
    values_by_id = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows), "an id occurs twice"
    return values_by_id


def assert_same_rows(actual, expected):
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def run_sql(table_dir, sql):
    """Run a DuckDB query on the tables in ``table_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{table_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def load_course_catalog(table_dir):
    """Return the course ids and the edges whose endpoints are both known courses."""
    ids = [node for (node,) in run_sql(table_dir, "SELECT node FROM courses")[1]]
    known_ids = set(ids)
    rows = run_sql(table_dir, "SELECT from_node, to_node FROM prereqs")[1]
    return ids, [edge for edge in rows if known_ids.issuperset(edge)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_input_plans(spark):
    """Force large-input plans on small data: salted joins, many tasks and no auto-broadcast."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 5)
        patch.setattr(sizing, "MIN_TASK_ROWS", 25)
        with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield
