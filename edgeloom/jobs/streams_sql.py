"""DuckDB reference queries for the streaming jobs' final state, after all input is processed."""

from edgeloom.jobs.shared_sql import (
    ARCS,
    COURSE_GRAPH,
    DEGREES,
    MOVES,
    WEAK_COMPONENT_LABELS,
    LATEST_EDITS,
    build_query,
)

STREAM_DEGREES = build_query(
    COURSE_GRAPH,
    DEGREES,
    """
    SELECT id, in_degree, out_degree, max(recorded_at) AS last_recorded_at
    FROM degrees JOIN (SELECT unnest([src, dst]) AS id, recorded_at FROM e) USING (id)
    GROUP BY ALL
    """,
)

STREAM_COMPONENTS = build_query(
    COURSE_GRAPH, ARCS, WEAK_COMPONENT_LABELS, "SELECT * FROM weak"
)

STREAM_MUTUAL_EDGE_ALERTS = build_query(
    COURSE_GRAPH,
    "firsts AS (SELECT src, dst, min(recorded_at) AS first_at FROM e GROUP BY src, dst)",
    """
    SELECT ab.src AS a_id, ab.dst AS b_id, ab.first_at AS first_ab_at, ba.first_at AS first_ba_at
    FROM firsts ab JOIN firsts ba ON ba.src = ab.dst AND ba.dst = ab.src WHERE ab.src < ab.dst
    """,
)

STREAM_EDGE_EDITS = build_query(
    LATEST_EDITS,
    """
    SELECT src, dst, edit_kind = 'put' AS live, edit_id, edited_at,
           if(live, relationship_type, NULL) AS relationship_type, if(live, effort, NULL) AS effort
    FROM winners
    """,
)

STREAM_TRANSITION_COUNTS = build_query(MOVES, "SELECT * FROM move_counts")

STREAM_STATE_OCCUPANCY = """
    SELECT seen_at::DATE AS seen_on, state_id, chain_states.venue_id,
           count(DISTINCT step_id) AS readings, count(DISTINCT visit_id) AS visits
    FROM visit_steps JOIN chain_states ON id = state_id WHERE seen_at IS NOT NULL GROUP BY ALL
"""
