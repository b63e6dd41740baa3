"""Long-run chain analysis: stationary distributions, exit probabilities and expected exit times.

Each is solved per class by state elimination, which is exact regardless of the chain's mixing time.
Class size only determines the execution strategy: a single task (``dense``), joins (``reduction``)
or tiles distributed across tasks (``tiles``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.grouping import with_group_total
from edgeloom.functions.skew import HotKeys, salted_join
from edgeloom.graph import Graph
from edgeloom.markov.classes import label_cells_by_class
from edgeloom.markov.dense import (
    balance_classes,
    leave_classes,
    visit_classes,
    visit_pieces,
)
from edgeloom.markov.reduction import MAX_DENSE_STATES, Reduction, reduce_classes
from edgeloom.markov.tiles import TILE_STATES, TiledClassSolver
from edgeloom.operators.diffusion import Flow, diffuse
from edgeloom.operators.links import Links
from edgeloom.operators.paths import nearest_targets
from edgeloom.operators.pieces import split_by_paths
from edgeloom.operators.strong_components import cycle_labels
from edgeloom.plans.levels import sum_levels, union_all
from edgeloom.plans.workspace import frees_intermediates, materialize, save

_TRANSITION_EXPRS = ("class_id AS piece", "src", "dst", "value AS p", "value AS t")


@frees_intermediates
def stationary_distribution(
    transitions: DataFrame, max_dense_states: int = MAX_DENSE_STATES
) -> DataFrame:
    """Return ``(id, class_id, probability)`` for the states of every closed class."""
    cells = save(transitions)
    id_type = dict(transitions.dtypes)["src"]
    labels = cycle_labels(cells)
    labelled = label_cells_by_class(cells.frame, labels)
    transient = labelled.where("leaves").select("class_id").distinct()
    closed = salted_join(
        labelled, transient, "class_id", "anti", hot=HotKeys(labels, "component")
    )

    reduction = reduce_classes(closed.selectExpr(*_TRANSITION_EXPRS), max_dense_states)
    schema = f"piece {id_type}, id {id_type}, mass DOUBLE"
    parts = [split.finish_small(balance_classes, schema) for split in reduction.small]
    if reduction.tangled is not None:
        parts.append(
            _solve_stationary_tiled(
                reduction.tangled, min(max_dense_states, TILE_STATES)
            )
        )
    masses = _back_substitute_states(union_all(parts), reduction, "piece")
    return with_group_total(masses, "piece", "mass").selectExpr(
        "id", "piece AS class_id", "mass / total AS probability"
    )


@frees_intermediates
def exit_times(
    states: DataFrame,
    transitions: DataFrame,
    is_exit: str,
    max_dense_states: int = MAX_DENSE_STATES,
) -> DataFrame:
    """Return ``(id, exit_probability, expected_moves)`` for every state.

    ``is_exit`` is a SQL predicate on ``states``. ``expected_moves`` is conditional on reaching an
    exit, and is null if no exit is reachable.
    """
    exits = states.where(is_exit).selectExpr("id AS src")
    acyclic_transitions = _ClassFlow(
        transitions.join(exits, "src", "anti"), max_dense_states
    ).onward()
    reverse_links = Links(
        materialize(
            acyclic_transitions.selectExpr("dst AS src", "src AS dst", "p", "t")
        )
    )
    flow = Flow({"chance": [("p", "chance")], "time": [("t", "chance"), ("p", "time")]})
    initial_values = states.selectExpr(
        "id", f"if({is_exit}, 1D, 0D) AS chance", "0D AS time"
    )
    return (
        diffuse(reverse_links, initial_values, flow)
        .groupBy("id")
        .agg(
            F.expr("least(sum(chance), 1D) AS exit_probability"),
            F.expr("try_divide(sum(time), sum(chance)) AS expected_moves"),
        )
    )


@frees_intermediates
def time_in_states(
    states: DataFrame,
    transitions: DataFrame,
    is_start: str,
    is_exit: str,
    max_dense_states: int = MAX_DENSE_STATES,
) -> DataFrame:
    """Return ``(start_id, id, expected_units, share)``: the expected time spent in each state.

    A walk starts at an active state matching ``is_start`` and ends when it leaves the active states.
    A state is active if it does not match ``is_exit`` but can reach one that does. Both conditions
    are SQL predicates on ``states``.

    Walks whose reachable states fit in one dense matrix are solved directly. The rest are
    propagated class by class.
    """
    cells = materialize(transitions)
    graph = Graph(states, cells, checked=True)
    active_ids = (
        nearest_targets(graph, is_exit)
        .where("hops > 0")
        .selectExpr("id", "true AS goes_on")
    )
    edges = materialize(
        graph.hubs.join(cells.where("src <> dst"), active_ids, "dst", "left")
    )
    termination_stats = edges.groupBy(F.expr("src AS id")).agg(
        F.expr("sum(if(goes_on, 0D, value)) AS end_p"),
        F.expr("count(goes_on) = 0 AS is_last"),
    )
    start_flags = states.selectExpr("id", f"({is_start}) IS TRUE AS is_start")
    active = materialize(
        termination_stats.join(active_ids, "id", "semi").join(start_flags, "id")
    )

    active_edges = edges.where("goes_on").select("src", "dst", "value")
    active_edges = graph.hubs.join(
        active_edges, active.selectExpr("id", "end_p AS dst_end_p"), "dst"
    )
    active_edges = graph.hubs.join(
        active_edges, active.selectExpr("id", "end_p AS src_end_p", "is_start"), "src"
    )
    split = split_by_paths(save(active_edges), max_dense_states - 1, end="src")
    schema = f"start_id {graph.id_type}, id {graph.id_type}, mass DOUBLE"
    terminal_starts = active.where("is_start AND is_last")
    parts = [
        split.finish_small(visit_pieces, schema),
        terminal_starts.selectExpr("id AS start_id", "id", "1 / end_p AS mass"),
    ]
    if split.large:
        parts.append(
            _compute_visits_by_class(cells, split.large.frame, max_dense_states)
        )
    return with_group_total(
        materialize(union_all(parts)), "start_id", "mass"
    ).selectExpr("start_id", "id", "mass AS expected_units", "mass / total AS share")


def _compute_visits_by_class(
    cells: DataFrame, active_edges: DataFrame, max_dense_states: int
) -> DataFrame:
    """Compute the same expected visits as ``visit_pieces`` for subgraphs of any size."""
    active_ids = active_edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    class_flow = _ClassFlow(
        salted_join(cells, active_ids.toDF("src"), "src", "semi"), max_dense_states
    )
    forward_links = Links(materialize(class_flow.onward()))
    visit_links = Links(materialize(class_flow.visits()))

    def propagate_mass(level: DataFrame) -> DataFrame:
        return forward_links.send(level, "sum(mass * p) AS mass", keys=["start_id"])

    starts = active_edges.where("is_start").selectExpr("src AS id").distinct()
    initial_masses = starts.selectExpr("id AS start_id", "id", "1D AS mass")
    arrivals = sum_levels(initial_masses, propagate_mass, ["mass"])
    visits = visit_links.send(arrivals, "sum(mass * visits) AS mass", keys=["start_id"])
    return _back_substitute_states(visits, class_flow.reduction, "start_id")


class _ClassFlow:
    """Computes exit transitions and expected visits for a chain's communicating classes."""

    def __init__(self, transitions: DataFrame, max_dense_states: int) -> None:
        cells = save(transitions)
        jumps = label_cells_by_class(cells.frame, cycle_labels(cells)).selectExpr(
            *_TRANSITION_EXPRS
        )
        self.reduction = reduce_classes(jumps, max_dense_states)
        self._ends = cells.frame.select("src", "dst").schema.toDDL()
        self._tiled: list[TiledClassSolver] = []
        if (unreduced := self.reduction.tangled) is not None:
            inner_states = unreduced.selectExpr(
                "piece", "src AS dst", "false AS leaves"
            ).distinct()
            flagged = salted_join(
                unreduced, inner_states, ["piece", "dst"], "left"
            ).fillna(True, ["leaves"])
            open_classes = flagged.where("leaves").select("piece").distinct()
            hot_keys = HotKeys(unreduced, "piece")
            flagged = salted_join(flagged, open_classes, "piece", "semi", hot=hot_keys)
            self._tiled.append(
                TiledClassSolver(flagged, min(max_dense_states, TILE_STATES))
            )

    def onward(self) -> DataFrame:
        """Return acyclic transitions ``(src, dst, p, t)`` that preserve absorption probabilities."""
        schema = f"{self._ends}, p DOUBLE, t DOUBLE"
        parts = [
            split.finish_small(leave_classes, schema) for split in self.reduction.small
        ]
        return union_all(
            parts + [solver.exits() for solver in self._tiled] + self.reduction.leaving
        )

    def visits(self) -> DataFrame:
        """Return ``(src, dst, visits)``: expected visits before the next ``onward`` transition."""
        schema = f"{self._ends}, visits DOUBLE"
        parts = [
            split.finish_small(visit_classes, schema) for split in self.reduction.small
        ]
        parts += [solver.visits().drop("piece") for solver in self._tiled]
        return union_all(parts + self.reduction.stays)


def _solve_stationary_tiled(transitions: DataFrame, tile_states: int) -> DataFrame:
    """Compute stationary masses as expected visits between returns to each class's first state."""
    first_states = transitions.groupBy("piece").agg(F.expr("min(src) AS first"))
    flagged = salted_join(transitions, first_states, "piece").withColumn(
        "leaves", F.expr("dst = first")
    )
    visits = TiledClassSolver(flagged.drop("first"), tile_states).visits(
        from_first_only=True
    )
    return visits.selectExpr("piece", "dst AS id", "visits AS mass")


def _back_substitute_states(
    masses: DataFrame, reduction: Reduction, key: str
) -> DataFrame:
    """Materialize ``(key, id, mass)``, adding the eliminated states by back substitution."""
    masses = materialize(masses)
    if not reduction.entering:
        return masses
    incoming_links = Links(materialize(union_all(reduction.entering)))

    def propagate_mass(level: DataFrame) -> DataFrame:
        return incoming_links.send(level, "sum(mass * p) AS mass", keys=[key])

    return sum_levels(masses, propagate_mass, ["mass"])
