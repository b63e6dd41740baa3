"""Reduction of large communicating classes by exact state elimination.

A transition, or jump, ``(piece, src, dst, p, t)`` means that the next non-eliminated state after
``src`` is ``dst`` with probability ``p``. ``t`` is the expected number of steps multiplied by ``p``,
and ``piece`` is the class of ``src``. Eliminating a state joins its incoming transitions with its
outgoing ones. This requires no subtraction, so it is numerically stable even for slowly mixing
chains (Grassmann, Taksar and Heyman, 1985).
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import Hubs, chain_join
from edgeloom.operators.pieces import SubgraphSplit, split_by_size
from edgeloom.plans.workspace import materialize, save

# Maximum distinct destination states, internal or external, for solving a class as a dense matrix.
MAX_DENSE_STATES = 1_000

# Maximum net transitions added per eliminated state. Keeps the table linear in the state count.
_MAX_FILL_IN = 8
# Elimination continues while more than this fraction of the states is eligible.
_MIN_CHEAP_STATE_FRACTION = 0.05


@dataclass
class Reduction:
    """The reduced classes and the data needed to back-substitute the eliminated states.

    ``entering`` holds transitions into eliminated states, with ``p`` scaled to the expected visits
    to the destination. ``leaving`` holds their outgoing transitions, adjusted for self-loops. Both
    are acyclic. ``stays`` holds the expected visits to each eliminated state per arrival.
    """

    small: list[SubgraphSplit] = field(default_factory=list)
    tangled: DataFrame | None = None
    entering: list[DataFrame] = field(default_factory=list)
    leaving: list[DataFrame] = field(default_factory=list)
    stays: list[DataFrame] = field(default_factory=list)


def reduce_classes(transitions: DataFrame, max_states: int) -> Reduction:
    """Eliminate states until each class has at most ``max_states`` destinations or is too dense.

    Sparse classes such as rings and queues lose a constant fraction of their states per iteration
    and stay sparse. Large, densely connected classes are left for ``tiles``.
    """
    reduction = Reduction()
    while True:
        split = split_by_size(transitions, max_states, size="count(DISTINCT dst)")
        if split.small_rows or not reduction.small:
            reduction.small.append(split)
        if not split.large:
            return reduction
        selected_states = _select_states_to_eliminate(
            split.large.frame, seed=len(reduction.leaving)
        )
        if selected_states is None:
            reduction.tangled = split.large.frame
            return reduction
        transitions = _eliminate_states(split.large.frame, selected_states, reduction)
        split.large.release()


def _select_states_to_eliminate(transitions: DataFrame, seed: int) -> DataFrame | None:
    """Return an independent set of states with low fill-in, or None if too few are eligible."""
    endpoints = transitions.selectExpr(
        "*", "src = dst AS stays", "explode(array(true, false)) AS at_src"
    )
    state_stats = endpoints.groupBy("piece", F.expr("if(at_src, src, dst) AS id")).agg(
        F.expr("count_if(NOT stays AND NOT at_src) AS ins"),
        F.expr("count_if(NOT stays AND at_src) AS outs"),
        F.expr("sum(if(NOT stays AND at_src, p, 0)) AS leave_p"),
        F.expr("sum(if(stays AND at_src, t, 0)) AS stay_t"),
    )
    states = save(
        state_stats.where("leave_p > 0").selectExpr(
            "id",
            "struct(piece, leave_p, stay_t) AS gone",
            f"struct(xxhash64({seed}, id) AS number, id) AS draw",
            f"double(ins) * outs <= ins + outs + {_MAX_FILL_IN} AS cheap",
        ),
        cheap="count_if(cheap)",
    )
    if states.metrics["cheap"] <= _MIN_CHEAP_STATE_FRACTION * states.rows:
        return None
    candidates = states.frame.where("cheap")
    conflicts = Hubs(transitions).join_ends(
        transitions.where("src <> dst"), candidates, "draw"
    )
    excluded_ids = conflicts.selectExpr(
        "greatest(src_draw, dst_draw).id AS id"
    ).distinct()
    return materialize(candidates.join(excluded_ids, "id", "anti").select("id", "gone"))


def _eliminate_states(
    transitions: DataFrame, selected_states: DataFrame, reduction: Reduction
) -> DataFrame:
    """Return the chain without the selected states, recording their transitions in ``reduction``."""
    annotated = materialize(
        Hubs(transitions).join_ends(transitions, selected_states, "gone", "left")
    )
    outgoing = annotated.where("src_gone IS NOT NULL AND src <> dst").selectExpr(
        "src",
        "dst",
        "p / src_gone.leave_p AS p",
        "(t + src_gone.stay_t * p / src_gone.leave_p) / src_gone.leave_p AS t",
    )
    remaining = annotated.where("src_gone IS NULL")
    incoming = remaining.where("dst_gone.piece = piece")
    reduction.leaving.append(outgoing)
    self_visits = selected_states.selectExpr(
        "id AS src", "id AS dst", "1 / gone.leave_p AS visits"
    )
    reduction.stays.append(self_visits)
    reduction.entering.append(
        incoming.selectExpr("src", "dst", "p / dst_gone.leave_p AS p")
    )

    bypasses = chain_join(
        incoming.selectExpr("piece", "src", "dst AS via", "p AS in_p", "t AS in_t"),
        outgoing.withColumnRenamed("src", "via"),
    ).selectExpr("piece", "src", "dst", "in_p * p AS p", "in_t * p + in_p * t AS t")
    unchanged = remaining.where("NOT dst_gone.piece <=> piece").select(
        *bypasses.columns
    )
    grouped = unchanged.union(bypasses).groupBy("piece", "src", "dst")
    return grouped.agg(F.expr("sum(p) AS p"), F.expr("sum(t) AS t"))
