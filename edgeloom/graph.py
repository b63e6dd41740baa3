"""A directed property graph backed by vertex and edge DataFrames."""

import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.records import build_struct_sql, prefix_columns_sql
from edgeloom.functions.skew import Hubs
from edgeloom.plans.workspace import materialize


class GraphError(ValueError):
    """Raised when the tables do not form a valid graph, or an operation is invalid for it."""


class Graph:
    """Vertices with a unique ``id`` and edges from ``src`` to ``dst``, with arbitrary attributes.

    Ids may be integers or strings. Self-loops and parallel edges are kept. Dangling edges (rows of
    ``edge_rows`` with a null or unknown endpoint) are excluded from ``edges``; if there are none,
    pass ``checked=True`` to skip that join. Creating a graph does not trigger a Spark job.
    """

    def __init__(
        self, vertices: DataFrame, edge_rows: DataFrame, *, checked: bool = False
    ) -> None:
        types = {
            "id": _key_type(vertices, "id"),
            "src": _key_type(edge_rows, "src"),
            "dst": _key_type(edge_rows, "dst"),
        }
        if len(set(types.values())) > 1:
            raise GraphError(f"id, src and dst must have one type, found {types}")
        self.vertices = vertices
        self.edge_rows = edge_rows
        self.checked = checked
        self.id_type = types["id"]
        self.hubs = Hubs(edge_rows)

    @classmethod
    def from_tables(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        *,
        id_column: str = "id",
        src_column: str = "src",
        dst_column: str = "dst",
    ) -> "Graph":
        """Build a graph from tables with custom key column names."""
        return cls(
            _rename_columns(vertices, {id_column: "id"}),
            _rename_columns(edges, {src_column: "src", dst_column: "dst"}),
        )

    @cached_property
    def edges(self) -> DataFrame:
        """The edge rows whose endpoints both exist in the vertex table."""
        return (
            self.edge_rows
            if self.checked
            else self.hubs.among(self.edge_rows, self.vertices)
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Distinct ``(src, dst)`` pairs, with the parallel edge count in ``edges``."""
        return self.edges.groupBy("src", "dst").agg(F.expr("count(1) AS edges"))

    def triplets(self) -> DataFrame:
        """Return one row per edge, with the structs ``src``, ``edge`` and ``dst``."""
        edge_columns = self.edge_rows.columns
        vertex_columns = self.vertices.columns
        df = self.edge_rows.selectExpr(
            "src", "dst", *prefix_columns_sql("edge", edge_columns)
        )
        for end in ("src", "dst"):
            df = self.hubs.join(
                df,
                self.vertices.selectExpr(
                    "id", *prefix_columns_sql(end, vertex_columns)
                ),
                end,
            )
        return df.selectExpr(
            build_struct_sql("src", vertex_columns, id="src"),
            build_struct_sql("edge", edge_columns, src="src", dst="dst"),
            build_struct_sql("dst", vertex_columns, id="dst"),
        )

    def annotate(self, values: DataFrame) -> DataFrame:
        """Join the vertex attributes to a result keyed by ``id``.

        Spark column names are case-insensitive, so a result ``label`` and an attribute ``Label``
        would be ambiguous. Such a conflict raises ``GraphError``; rename either column first.
        """
        attribute_names = {column.lower() for column in self.vertices.columns} - {"id"}
        conflicts = [
            column for column in values.columns if column.lower() in attribute_names
        ]
        if conflicts:
            raise GraphError(f"the vertices already have columns named {conflicts}")
        return values.join(self.vertices, "id")

    def filter_vertices(self, condition: Column | str) -> "Graph":
        """Return the subgraph induced by the vertices that match a condition."""
        return Graph(self.vertices.where(condition), self.edge_rows)

    def filter_edges(self, condition: Column | str) -> "Graph":
        """Filter the edges by a condition, keeping all vertices."""
        return Graph(
            self.vertices, self.edge_rows.where(condition), checked=self.checked
        )

    def select_edges(self, *attributes: str) -> "Graph":
        """Keep only the given edge attributes."""
        edges = self.edge_rows.select("src", "dst", *attributes)
        return Graph(self.vertices, edges, checked=self.checked)

    def reverse(self) -> "Graph":
        """Reverse the direction of every edge."""
        reversed_edges = _rename_columns(self.edge_rows, {"src": "dst", "dst": "src"})
        return Graph(self.vertices, reversed_edges, checked=self.checked)

    def stored(self, *attributes: str) -> "Graph":
        """Materialize the valid edges with the given attributes, for reuse across operators."""
        edges = materialize(self.edges.select("src", "dst", *attributes))
        return Graph(self.vertices, edges, checked=True)

    def screened(self) -> "Graph":
        """Drop dangling edges by anti-joining against a materialized table of unknown endpoints.

        If that table is small enough to broadcast, this avoids the shuffle of edge attributes that
        a join to all vertices could require.
        """
        if self.checked:
            return self
        edges = self.edge_rows.where("src IS NOT NULL AND dst IS NOT NULL")
        endpoint_ids = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
        unknown_ids = materialize(endpoint_ids.join(self.vertices, "id", "anti"))
        for end in ("dst", "src"):
            edges = self.hubs.join(edges, unknown_ids, end, "anti")
        columns = [f"`{column}`" for column in self.edge_rows.columns]
        validated_graph = Graph(self.vertices, edges.selectExpr(*columns), checked=True)
        validated_graph.hubs = self.hubs
        return validated_graph

    def with_stored_pairs(self) -> "Graph":
        """Materialize ``pairs`` for reuse by operators that start by merging parallel edges.

        The returned graph shares this graph's hubs, so hot key detection runs only once.
        """
        graph = copy.copy(self)
        graph.pairs = materialize(self.pairs)
        return graph

    def drop_isolated_vertices(self) -> "Graph":
        """Remove vertices with no incident edges. Vertices with a self-loop are kept."""
        endpoint_ids = self.edges.selectExpr(
            "explode(array(src, dst)) AS id"
        ).distinct()
        return Graph(
            self.vertices.join(endpoint_ids, "id", "semi"), self.edges, checked=True
        )


def _key_type(df: DataFrame, name: str) -> str:
    types = [data_type for column, data_type in df.dtypes if column.lower() == name]
    if len(types) != 1:
        raise GraphError(f"expected exactly one column {name!r} among {df.columns}")
    return types[0]


def _rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in a single projection, so that two columns can swap names."""
    lowercase_mapping = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(
        *[lowercase_mapping.get(column.lower(), column) for column in df.columns]
    )
