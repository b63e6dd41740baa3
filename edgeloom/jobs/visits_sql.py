"""DuckDB reference queries for the visit jobs."""

from edgeloom.jobs.shared_sql import (
    CHAIN_GRAPH,
    MOVES,
    PROBABILITY_MATRIX,
    WEIGHT_MATRIX,
    build_query,
)

_FITTED = """
fitted AS (SELECT *, moves / sum(moves) OVER (PARTITION BY src) AS weight FROM move_counts)"""

MARKOV_FIT = build_query(MOVES, _FITTED, "SELECT * FROM fitted")

MARKOV_DRIFT = build_query(
    CHAIN_GRAPH,
    WEIGHT_MATRIX,
    PROBABILITY_MATRIX,
    MOVES,
    _FITTED,
    """
    SELECT id, sum(moves)::BIGINT AS moves, sum(least(weight, coalesce(value, 0))) AS overlap
    FROM fitted LEFT JOIN p USING (src, dst) JOIN chain_states ON id = fitted.src GROUP BY id
    """,
)

VISIT_LIKELIHOOD = build_query(
    CHAIN_GRAPH,
    WEIGHT_MATRIX,
    PROBABILITY_MATRIX,
    MOVES,
    """
    SELECT visit_id, count(steps.dst) AS moves,
           count(steps.dst) FILTER (value IS NULL) AS impossible_moves,
           round(coalesce(sum(ln(value)), 0), 9) AS log_likelihood
    FROM steps LEFT JOIN p USING (src, dst) GROUP BY visit_id
    """,
)
