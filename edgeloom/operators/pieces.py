"""Split small, independent subgraphs out of a distributed loop for local processing.

After its first iterations, a loop is usually left with many tiny, independent subgraphs, and each
further iteration would cost a shuffle for little work. Subgraphs within a size limit are
hash-partitioned across tasks and solved locally. Larger ones stay with the distributed algorithm.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import HotKeys, Hubs, salted_join
from edgeloom.operators.components import label_weak_components
from edgeloom.plans.sizing import task_count
from edgeloom.plans.workspace import Saved, save

MAX_SUBGRAPH_EDGES = 20_000

_BATCHES_PER_TASK = 4
# A worker holds one batch in memory at a time, so larger inputs get more batches, not larger ones.
_BATCH_EDGES = 50_000
# A task iterates over its edges many times, so even a small number of edges justifies a core.
_MIN_TASK_EDGES = 1_000


@dataclass(frozen=True)
class SubgraphSplit:
    """Edges split by whether their subgraph, given by ``piece``, is within the size limit."""

    small: DataFrame
    small_rows: int
    large: Saved | None

    def finish_small(
        self, function: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``function`` to batches of small subgraphs, keeping each subgraph in one batch."""
        tasks = task_count(self.small.sparkSession, self.small_rows, _MIN_TASK_EDGES)
        num_batches = max(tasks * _BATCHES_PER_TASK, self.small_rows // _BATCH_EDGES)
        batch = F.pmod(F.xxhash64("piece"), F.lit(num_batches))
        # Repartitioning alone is not enough: AQE may split a partition, but never a group.
        batches = (
            self.small.withColumn("batch", batch)
            .repartition(tasks, "batch")
            .groupBy("batch")
        )
        return batches.applyInArrow(function, schema)


def split_by_component(pairs: Saved, max_edges: int) -> SubgraphSplit:
    """Split saved, distinct ``(src, dst, ...)`` pairs by weakly connected component size."""
    labels = label_weak_components(pairs).withColumnRenamed("component", "piece")
    return split_by_size(Hubs(pairs.frame).join(pairs.frame, labels, "src"), max_edges)


def split_by_paths(pairs: Saved, max_edges: int, end: str = "dst") -> SubgraphSplit:
    """Split saved, distinct pairs without self-loops so all paths to a vertex share a subgraph.

    No path passes through a vertex with no incoming edges, so it does not connect subgraphs,
    regardless of its out-degree: each of its edges is assigned to the destination's subgraph. With
    ``end="src"``, the same applies to paths from a vertex and to vertices with no outgoing edges.
    """
    edges = pairs.frame
    hubs = Hubs(pairs.frame)
    other_end = "src" if end == "dst" else "dst"
    endpoint_ids = edges.selectExpr(f"{end} AS id").distinct()
    inner_edges = save(
        hubs.join(edges.select("src", "dst"), endpoint_ids, other_end, "semi")
    )
    labelled = hubs.join(edges, label_weak_components(inner_edges), end, "left")
    subgraph_sql = f"coalesce(component, {end}) AS piece"
    return split_by_size(labelled.selectExpr(*edges.columns, subgraph_sql), max_edges)


def split_by_size(
    edges: DataFrame, limit: int, size: str = "count(1)"
) -> SubgraphSplit:
    """Split edges by whether the SQL aggregate ``size`` for their ``piece`` is within ``limit``."""
    saved_edges = save(edges)
    edges = saved_edges.frame
    row_count = saved_edges.rows
    if row_count <= limit:
        return SubgraphSplit(edges, row_count, None)
    sizes = edges.groupBy("piece").agg(F.expr(f"{size} AS size"))
    oversized = save(sizes.where(f"size > {limit}").select("piece"))
    if not oversized.rows:
        return SubgraphSplit(edges, row_count, None)
    hot_keys = HotKeys(edges, "piece")
    large = save(salted_join(edges, oversized.frame, "piece", "semi", hot=hot_keys))
    small = salted_join(edges, oversized.frame, "piece", "anti", hot=hot_keys)
    return SubgraphSplit(small, row_count - large.rows, large)
