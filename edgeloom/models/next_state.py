"""Predict a visitor's next state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.grouping import majority_vote
from edgeloom.functions.skew import HotKeys, salted_join
from edgeloom.plans.workspace import materialize

# Margin, in standard deviations, that a destination needs in a context to override the baseline.
_MIN_LEAD = 2.5

_NORMALIZED_SRC_EXPR = "lower(trim(src)) AS spelling"


def with_previous_state(transitions: DataFrame) -> DataFrame:
    """Add ``previous``, the state before ``src``. It is null for a visit's first transition."""
    previous_states = transitions.selectExpr(
        "next_step_id AS step_id", "src AS previous"
    )
    return transitions.join(previous_states, "step_id", "left")


def predict_next_states(training: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``baseline`` to materialized cases ``(step_id, previous, src)``.

    The baseline is the most frequent ``dst`` for ``src`` in the training data, or ``src`` itself if
    it has no outgoing transitions there. The prediction overrides the baseline when visitors with
    the same previous state significantly favour another destination. An unseen state is matched to
    known states ignoring case and surrounding spaces.
    """
    context_keys = ["previous", "src"]
    counts = materialize(
        training.groupBy(*context_keys, "dst").agg(F.expr("count(1) AS moves"))
    )
    first_order = majority_vote(counts, "src", "dst", "moves").selectExpr(
        "src", "winner AS usual"
    )
    second_order = (
        salted_join(counts, first_order, "src")
        .groupBy("previous", "src")
        .agg(
            F.expr("min(struct(-moves AS lead, dst)).dst AS habit"),
            F.expr("max(moves) AS habit_moves"),
            F.expr("sum(if(dst = usual, moves, 0)) AS usual_moves"),
        )
        .where(
            f"habit_moves - usual_moves > {_MIN_LEAD} * sqrt(habit_moves + usual_moves)"
        )
        .select("previous", "src", "habit")
    )
    fallbacks = majority_vote(
        counts.selectExpr("*", _NORMALIZED_SRC_EXPR), "spelling", "dst", "moves"
    )

    predictions = cases = cases.selectExpr("*", _NORMALIZED_SRC_EXPR)
    for keys, lookup in (
        (context_keys, second_order),
        (["src"], first_order),
        (["spelling"], fallbacks.selectExpr("spelling", "winner AS alike")),
    ):
        predictions = salted_join(
            predictions, lookup, keys, "left", hot=HotKeys(cases, *keys)
        )
    return predictions.selectExpr(
        *cases.drop("spelling").columns,
        "coalesce(habit, usual, alike, src) AS predicted",
        "coalesce(usual, src) AS baseline",
    )
