"""Reusable edge tables for message passing in iterative algorithms."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import Hubs, JoinSide, many_to_many_join
from edgeloom.plans.sizing import fits_broadcast
from edgeloom.plans.workspace import materialize


class Links:
    """A materialized ``(src, dst, ...)`` table whose hubs are detected once, unless provided."""

    def __init__(self, materialized_edges: DataFrame, hubs: Hubs | None = None) -> None:
        # Spark would infer this filter for only some steps of a plan, which prevents scan reuse.
        self.frame = materialized_edges.where("src IS NOT NULL AND dst IS NOT NULL")
        self.hubs = hubs if hubs and self.is_large else Hubs(materialized_edges)

    def leaving(self, values: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Join ``values``, unique by ``id`` and ``keys``, to each vertex's outgoing edges."""
        if not keys:
            return self.hubs.join(self.frame, values, "src")
        # With additional keys, the values are skewed towards vertices with a high in-degree.
        return many_to_many_join(
            JoinSide(values.withColumnRenamed("id", "src"), self.hubs.at["dst"], keys),
            JoinSide(self.frame, self.hubs.at["src"], ["dst"]),
            "src",
        )

    def send(
        self, values: DataFrame, *aggregates: str, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Propagate ``values`` one hop and apply SQL aggregates by ``keys`` and destination ``id``.

        If the values are small enough to broadcast and the edges are not, the result is
        materialized. Spark then knows its size in the next iteration and can broadcast it instead
        of shuffling all the edges.
        """
        messages = self.leaving(values, keys).groupBy(*keys, F.expr("dst AS id"))
        aggregated = messages.agg(*map(F.expr, aggregates))
        return (
            materialize(aggregated)
            if self.is_large and fits_broadcast(values)
            else aggregated
        )

    def narrowed(self, vertices: DataFrame) -> "Links":
        """Keep only the outgoing edges of ``vertices``, once later iterations need no others."""
        return Links(
            materialize(
                self.hubs.join(self.frame, vertices.select("id"), "src", "semi")
            )
        )

    @cached_property
    def is_large(self) -> bool:
        """Whether the edge table is too large to broadcast."""
        return not fits_broadcast(self.frame)
