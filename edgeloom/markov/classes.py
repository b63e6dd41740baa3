"""Communicating classes: maximal sets of mutually reachable states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import HotKeys, Hubs, salted_join
from edgeloom.operators.components import fill_missing_labels
from edgeloom.operators.strong_components import cycle_labels
from edgeloom.plans.workspace import save


def classify_states(states: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``(id, class_id, class_size, kind)`` for every state.

    A class with a transition to another class is transient. A closed class is absorbing if it has
    one state and recurrent otherwise.
    """
    edges = save(cells.select("src", "dst"))
    labels = cycle_labels(edges)
    members = fill_missing_labels(states, labels).toDF("id", "class_id")
    exits = (
        label_cells_by_class(edges.frame, labels)
        .where("leaves")
        .selectExpr("class_id", "leaves")
    )
    classes = (
        exits.union(members.selectExpr("class_id", "false"))
        .groupBy("class_id")
        .agg(
            F.expr("count_if(NOT leaves) AS class_size"),
            F.expr("bool_or(leaves) AS leaves"),
        )
    )
    kind_expr = "if(leaves, 'transient', if(class_size = 1, 'absorbing', 'recurrent'))"
    classified = salted_join(
        members, classes, "class_id", hot=HotKeys(labels, "component")
    )
    return classified.selectExpr("id", "class_id", "class_size", f"{kind_expr} AS kind")


def label_cells_by_class(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the source's ``class_id`` and a cross-class flag, ``leaves``, to materialized cells."""
    src_class = "coalesce(src_component, src)"
    dst_class = "coalesce(dst_component, dst)"
    labelled = Hubs(cells).join_ends(cells, labels, "component", "left")
    return labelled.selectExpr(
        *cells.columns,
        f"{src_class} AS class_id",
        f"{src_class} <> {dst_class} AS leaves",
    )
