"""Streaming views over edges ``(src, dst, recorded_at)`` or edge edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.functions.skew import salted_join
from edgeloom.graph import Graph
from edgeloom.operators.components import fill_missing_labels, label_weak_components
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.operators.edits import winning_edits
from edgeloom.plans.workspace import Saved, materialize, read_saved_tables, save
from edgeloom.streaming.live import MergeOnReadTable, StreamingView


class StreamingDegrees(StreamingView):
    """Maintains ``(id, in_degree, out_degree, last_recorded_at)`` for each vertex with an edge."""

    def __init__(self, vertices: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self._vertices = vertices
        schema = (
            f"id {_id_type(vertices)}, in_degree BIGINT, out_degree BIGINT,"
            " last_recorded_at TIMESTAMP_NTZ"
        )
        self._table = MergeOnReadTable(
            vertices.sparkSession, f"{folder}/degrees", schema, self._merge
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        endpoints = Graph(self._vertices, batch_df).edges.selectExpr(
            "stack(2, src, 0, 1, dst, 1, 0) AS (id, in_degree, out_degree)",
            "recorded_at AS last_recorded_at",
        )
        self._table.add(batch_id, self._merge(endpoints))

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            F.expr("sum(in_degree) AS in_degree"),
            F.expr("sum(out_degree) AS out_degree"),
            F.expr("max(last_recorded_at) AS last_recorded_at"),
        )


class StreamingComponents(StreamingView):
    """Maintains ``(id, component)``, labeling each vertex with its weak component's smallest id.

    Membership is stored as a union-find forest: a vertex's parent is a smaller id in its component.
    Merging two components updates one root instead of all its members. Each batch reads only the
    parent pointers from its own vertices up to their roots and applies path compression. Reading
    the view resolves all pointers.
    """

    def __init__(self, vertices: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self._vertices = vertices
        schema = f"id {_id_type(vertices)}, component {_id_type(vertices)}"
        self._table = MergeOnReadTable(
            vertices.sparkSession, f"{folder}/membership", schema, self._merge, key="id"
        )

    def read(self) -> DataFrame:
        parents = save(self._table.read().toDF("src", "dst"))
        return fill_missing_labels(self._vertices, label_weak_components(parents))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs = materialize(
            directed_pairs(Graph(self._vertices, batch_df), loops=False)
        )
        parents = self._pointers_from(
            pairs.selectExpr("explode(array(src, dst)) AS id"), batch_id
        )
        labels = label_weak_components(save(pairs.union(parents).distinct())).where(
            "id <> component"
        )
        self._table.add(batch_id, labels.join(parents, ["id", "component"], "anti"))

    def _pointers_from(self, frontier: DataFrame, batch_id: int) -> DataFrame:
        levels: list[Saved] = []
        while not levels or levels[-1].rows:
            parents = self._table.near(frontier, batch_id).join(
                frontier.distinct(), "id", "semi"
            )
            levels.append(save(self._merge(parents)))
            frontier = levels[-1].frame.selectExpr("component AS id")
        return read_saved_tables(levels)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        """Return each vertex's latest label, which is its smallest since components never split."""
        return df.groupBy("id").agg(F.expr("min(component) AS component"))


class StreamingMutualEdges(StreamingView):
    """Maintains ``(a_id, b_id, first_ab_at, first_ba_at)`` for pairs with edges in both directions.

    Each pair stays in Spark's state store indefinitely, so the reverse edge can arrive at any time.
    """

    def __init__(self, vertices: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self._vertices = vertices
        schema = (
            f"a_id {_id_type(vertices)}, b_id {_id_type(vertices)},"
            " first_ab_at TIMESTAMP_NTZ, first_ba_at TIMESTAMP_NTZ"
        )
        self._table = MergeOnReadTable(
            vertices.sparkSession, f"{folder}/alerts", schema, self._merge
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where("src <> dst")
            .groupBy(
                F.expr("least(src, dst) AS a_id"), F.expr("greatest(src, dst) AS b_id")
            )
            .agg(
                F.expr("min(if(src < dst, recorded_at, NULL)) AS first_ab_at"),
                F.expr("min(if(src > dst, recorded_at, NULL)) AS first_ba_at"),
                F.expr("bool_or(src < dst) AND bool_or(src > dst) AS mutual"),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so the whole stateful batch runs exactly once, regardless of join plans.
        alerts = materialize(batch_df.where("mutual").drop("mutual"))
        for join_key in ("a_id", "b_id"):
            alerts = salted_join(
                alerts, self._vertices.selectExpr(f"id AS {join_key}"), join_key, "semi"
            )
        self._table.add(batch_id, alerts)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("a_id", "b_id").agg(
            F.expr("min(first_ab_at) AS first_ab_at"),
            F.expr("min(first_ba_at) AS first_ba_at"),
        )


class StreamingEdgeEdits(StreamingView):
    """Maintains the latest edit for each edited vertex pair, using the schema of the edits.

    A drop that takes precedence stays in Spark's state store as a tombstone, so an older put that
    arrives late cannot restore the edge.
    """

    def __init__(self, spark: SparkSession, schema: StructType, folder: str) -> None:
        super().__init__(folder)
        self._table = MergeOnReadTable(
            spark, f"{folder}/edge_states", schema.toDDL(), winning_edits
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return winning_edits(stream)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(batch_id, batch_df)


def _id_type(vertices: DataFrame) -> str:
    return dict(vertices.dtypes)["id"]
