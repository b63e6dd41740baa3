"""Extract transitions from observed visits, fit a Markov chain and compare to a reference chain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.grouping import with_group_total
from edgeloom.functions.numbering import with_row_number
from edgeloom.functions.skew import HotKeys, salted_join
from edgeloom.plans.workspace import materialize

_ORDER_COLUMNS = ("seen_at", "step_id")
_NEXT_STEP_EXPR = "struct(step_id, state_id, seen_at)"


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null visit, state and timestamp. Duplicates are not removed."""
    is_complete = (
        "visit_id IS NOT NULL AND state_id IS NOT NULL AND seen_at IS NOT NULL"
    )
    return readings.where(is_complete).select(
        "visit_id", "step_id", "state_id", "seen_at"
    )


def pair_consecutive_steps(readings: DataFrame) -> DataFrame:
    """Return each distinct, valid reading as ``(visit_id, step_id, src)``, paired with the next.

    ``next_step_id``, ``dst`` and ``arrived_at`` describe the next reading and are null at the end
    of a visit. Most visits are ordered with a window function. A visit too large for one task, such
    as one from a forgotten tag, is range-sorted across multiple tasks instead.
    """
    steps = filter_valid_readings(readings)
    hot_keys = HotKeys(steps, "visit_id")
    if hot_keys.salts:
        is_hot = hot_keys.salt_count("visit_id") > 1
        paired = _pair_in_window(steps.where(~is_hot))
        paired = paired.unionByName(_pair_by_position(steps.where(is_hot)))
    else:
        paired = _pair_in_window(steps)
    return paired.selectExpr(
        "visit_id",
        "step_id",
        "state_id AS src",
        "next.step_id AS next_step_id",
        "next.state_id AS dst",
        "next.seen_at AS arrived_at",
    )


def extract_transitions(readings: DataFrame) -> DataFrame:
    """Return the transitions between consecutive steps, including self-transitions."""
    return pair_consecutive_steps(readings).where("dst IS NOT NULL")


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Return the transition count for each observed pair as ``(src, dst, moves)``."""
    return transitions.groupBy("src", "dst").agg(F.expr("count(1) AS moves"))


def fit_chain(transitions: DataFrame) -> DataFrame:
    """Return ``(src, dst, moves, weight)``, weighted by empirical transition probability."""
    counts = with_group_total(
        materialize(count_transitions(transitions)), "src", "moves"
    )
    return counts.selectExpr("src", "dst", "moves", "moves / total AS weight")


def compute_drift(
    fitted: DataFrame, states: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Return ``(id, moves, overlap)`` for each known state.

    ``overlap`` is 1 if the fitted and reference distributions match and 0 if they are disjoint.
    """
    overlaps = (
        fitted.join(transitions, ["src", "dst"], "left")
        .groupBy(F.expr("src AS id"))
        .agg(
            F.expr("sum(moves) AS moves"),
            F.expr("sum(least(weight, nvl(value, 0))) AS overlap"),
        )
    )
    return overlaps.join(states, "id", "semi")


def score_visits(readings: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return ``(visit_id, moves, impossible_moves, log_likelihood)`` under the reference chain.

    Transitions the chain does not allow are counted as impossible and excluded from the likelihood.
    """
    steps = materialize(
        pair_consecutive_steps(readings).select("visit_id", "src", "dst")
    )
    return (
        salted_join(steps, transitions, ["src", "dst"], "left")
        .groupBy("visit_id")
        .agg(
            F.expr("count(dst) AS moves"),
            F.expr("count(dst) - count(ln(value)) AS impossible_moves"),
            F.expr("round(coalesce(sum(ln(value)), 0D), 9) AS log_likelihood"),
        )
    )


def _pair_in_window(steps: DataFrame) -> DataFrame:
    """Pair each step with the next. Duplicates sort adjacently, so only the last one is kept."""
    visit_window = Window.partitionBy("visit_id").orderBy(*_ORDER_COLUMNS)
    paired = steps.withColumn(
        "next", F.lead(F.expr(_NEXT_STEP_EXPR)).over(visit_window)
    )
    return paired.where("NOT next.step_id <=> step_id")


def _pair_by_position(steps: DataFrame) -> DataFrame:
    numbered = with_row_number(
        steps.distinct(), ["visit_id", *_ORDER_COLUMNS], "position"
    )
    next_steps = numbered.selectExpr(
        "visit_id", "position - 1 AS position", f"{_NEXT_STEP_EXPR} AS next"
    )
    return numbered.join(next_steps, ["visit_id", "position"], "left").drop("position")
