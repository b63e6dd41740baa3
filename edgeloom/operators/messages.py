"""Message passing along edges, with aggregation per vertex."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph

Expression = Column | str


def send_messages(
    graph: Graph, *, to_src: Expression | None = None, to_dst: Expression | None = None
) -> DataFrame:
    """Return one ``(id, msg)`` row per edge and direction. Null messages are not sent.

    A message is an expression over the structs ``src``, ``edge`` and ``dst``, for example
    ``"src.credits * edge.weight"``. Only the referenced fields are read.
    """
    message_structs = [
        F.struct(F.expr(f"{endpoint}.id AS id"), _to_column(message).alias("msg"))
        for endpoint, message in (("src", to_src), ("dst", to_dst))
        if message is not None
    ]
    if not message_structs:
        raise ValueError("give a message to_src, to_dst or both")
    return (
        graph.triplets()
        .select(F.inline(F.array(*message_structs)))
        .where("msg IS NOT NULL")
    )


def aggregate_messages(
    graph: Graph,
    *aggregates: Expression,
    to_src: Expression | None = None,
    to_dst: Expression | None = None,
) -> DataFrame:
    """Send messages and aggregate ``msg`` for each vertex that receives at least one."""
    messages = send_messages(graph, to_src=to_src, to_dst=to_dst)
    return messages.groupBy("id").agg(*map(_to_column, aggregates))


def _to_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression
