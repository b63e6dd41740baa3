"""DuckDB reference queries for the Markov chain jobs."""

from edgeloom.jobs.shared_sql import (
    CHAIN_GRAPH,
    PROBABILITY_MATRIX,
    WEIGHT_MATRIX,
    build_query,
)

_DICTIONARY = """
dictionary AS (
    SELECT id, state_name, row_number() OVER (ORDER BY id DESC) - 1 AS state_index FROM chain_states
)"""

_INDEXED_MATRIX = """
indexed AS (
    SELECT a.state_index AS i, b.state_index AS j, value
    FROM m JOIN dictionary a ON a.id = src JOIN dictionary b ON b.id = dst
)"""

_POWERS = """
powers(n, src, dst, probability) AS (
    SELECT 1, src, dst, value FROM m
    UNION ALL
    SELECT n + 1, powers.src, m.dst, sum(probability * value)
    FROM powers JOIN m ON m.src = powers.dst WHERE n < 5 GROUP BY n, powers.src, m.dst
)"""

MARKOV_CHAIN_ANALYSIS = build_query(
    CHAIN_GRAPH,
    WEIGHT_MATRIX,
    _DICTIONARY,
    _POWERS,
    """
    cells AS (
        SELECT src, dst, sum(if(n = 1, probability, 0)) AS one_step,
               sum(if(n = 2, probability, 0)) AS two_step
        FROM powers WHERE n <= 2 GROUP BY src, dst
    )""",
    """
    SELECT src, dst, a.state_index AS i, b.state_index AS j,
           one_step, one_step * one_step AS one_step_squared, two_step,
           sum(one_step) OVER (PARTITION BY src) AS src_total,
           abs(src_total - 1) <= 1e-9 AS src_sums_to_one
    FROM cells JOIN dictionary a ON a.id = src JOIN dictionary b ON b.id = dst
    """,
)

SELF_LOOPS = "SELECT src, dst, weight FROM chain_edges WHERE src = dst"

OUT_WEIGHT_SUM = "SELECT src, sum(weight) AS total_weight FROM chain_edges GROUP BY src"

STOCHASTIC_CHECK = build_query(
    CHAIN_GRAPH,
    """
    SELECT id, count(src) AS out_edges,
           count(src) FILTER (weight IS NULL OR weight NOT BETWEEN 0 AND 1) AS bad_weights,
           coalesce(sum(weight) FILTER (weight BETWEEN 0 AND 1), 0) AS total_weight,
           bad_weights = 0 AND abs(total_weight - 1) <= 1e-9 AS is_stochastic
    FROM chain_states LEFT JOIN transitions ON src = id GROUP BY id
    """,
)

MESSAGES_TO_SOURCE = build_query(
    CHAIN_GRAPH,
    """
    SELECT src AS id, sum(weight) AS output FROM transitions WHERE weight IS NOT NULL GROUP BY src
    """,
)

STATE_INDEX = build_query(_DICTIONARY, "SELECT * FROM dictionary")

INDEX_EDGE_COLUMNS = """
    SELECT src, dst, weight,
           dense_rank() OVER (ORDER BY src DESC) - 1 AS src_index,
           dense_rank() OVER (ORDER BY dst DESC) - 1 AS dst_index
    FROM chain_edges WHERE src IS NOT NULL AND dst IS NOT NULL
"""

INDEX_DICTIONARY = build_query(
    f"numbered AS ({INDEX_EDGE_COLUMNS})",
    """
    entries AS (
        SELECT 'src' AS column_name, src AS state_id, src_index AS state_index FROM numbered
        UNION SELECT 'dst', dst, dst_index FROM numbered
    )""",
    """
    SELECT *, EXISTS (
        SELECT 1 FROM entries other
        WHERE other.column_name <> entries.column_name
          AND other.state_id = entries.state_id AND other.state_index = entries.state_index
    ) AS agrees
    FROM entries
    """,
)

TRANSITION_MATRIX = build_query(
    CHAIN_GRAPH, WEIGHT_MATRIX, _DICTIONARY, _INDEXED_MATRIX, "SELECT * FROM indexed"
)

MATRIX_ELEMENTWISE_POWER = build_query(
    CHAIN_GRAPH,
    WEIGHT_MATRIX,
    _DICTIONARY,
    _INDEXED_MATRIX,
    "SELECT i, j, value * value AS value FROM indexed",
)

TRANSITION_MATRIX_DENSE = build_query(
    CHAIN_GRAPH,
    WEIGHT_MATRIX,
    """
    places AS (
        SELECT id, venue_id, row_number() OVER (PARTITION BY venue_id ORDER BY id DESC) - 1 AS n
        FROM chain_states
    )""",
    """
    SELECT venue_id, a.n AS i, b.n AS j, coalesce(value, 0) AS value
    FROM places a JOIN places b USING (venue_id) LEFT JOIN m ON src = a.id AND dst = b.id
    """,
)

MARKOV_N_STEP = build_query(
    CHAIN_GRAPH, WEIGHT_MATRIX, _POWERS, "SELECT * FROM powers WHERE n IN (2, 5)"
)

MARKOV_STATE_FORECAST = build_query(
    CHAIN_GRAPH,
    WEIGHT_MATRIX,
    PROBABILITY_MATRIX,
    """
    forecast(start_id, n, id, probability) AS (
        SELECT id, 0, id, 1::DOUBLE FROM chain_states WHERE stage = 'entry'
        UNION ALL
        SELECT start_id, n + 1, dst, sum(probability * value)
        FROM forecast JOIN p ON src = id WHERE n < 10 GROUP BY start_id, n, dst
    )""",
    "SELECT * FROM forecast WHERE n > 0",
)

MARKOV_STATE_CLASSES = build_query(
    CHAIN_GRAPH,
    WEIGHT_MATRIX,
    """
    reach(src, dst) AS (
        SELECT id, id FROM chain_states
        UNION SELECT reach.src, m.dst FROM reach JOIN m ON m.src = reach.dst
    )""",
    """
    SELECT there.src AS id, min(back.src) AS class_id, count(back.src) AS class_size,
           CASE WHEN count(*) > class_size THEN 'transient'
                WHEN class_size = 1 THEN 'absorbing' ELSE 'recurrent' END AS kind
    FROM reach there LEFT JOIN reach back ON back.src = there.dst AND back.dst = there.src
    GROUP BY there.src
    """,
)
