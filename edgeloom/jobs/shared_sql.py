"""Shared DuckDB CTEs for the reference queries that compute each job's expected result."""


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


COURSE_GRAPH = """
v AS (SELECT node AS id, dept, code, label, credits FROM courses),
e AS MATERIALIZED (
    SELECT from_node AS src, to_node AS dst, relationship_type, effort, recorded_at
    FROM prereqs
    WHERE from_node IN (SELECT id FROM v) AND to_node IN (SELECT id FROM v)
)"""

DEGREES = """
degrees AS (
    SELECT id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
           in_degree + out_degree AS degree
    FROM v
    LEFT JOIN (SELECT dst AS id, count(*) AS n FROM e GROUP BY ALL) i USING (id)
    LEFT JOIN (SELECT src AS id, count(*) AS n FROM e GROUP BY ALL) o USING (id)
)"""

ARCS = "arcs AS MATERIALIZED (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e)"

# Requires ARCS.
WEAK_COMPONENT_LABELS = """
weak(id, component) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION ALL
    SELECT arcs.dst, min(weak.component)
    FROM weak JOIN arcs ON arcs.src = weak.id JOIN recurring.weak known ON known.id = arcs.dst
    WHERE weak.component < known.component
    GROUP BY arcs.dst
)"""

STRONG_COMPONENT_LABELS = """
reach(src, dst) AS (
    SELECT id, id FROM v UNION SELECT reach.src, e.dst FROM reach JOIN e ON e.src = reach.dst
),
strong AS MATERIALIZED (
    SELECT there.src AS id, min(there.dst) AS component, count(*) AS size
    FROM reach there JOIN reach back ON back.src = there.dst AND back.dst = there.src
    GROUP BY there.src
)"""

TRIANGLES = """
sides AS MATERIALIZED (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst
),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS id
    FROM sides x JOIN sides y ON y.a = x.b SEMI JOIN sides z ON z.a = x.a AND z.b = y.b
),
triangles AS (SELECT id, count(*) AS triangles FROM corners GROUP BY id)"""

OUT_DEGREES = "fan AS MATERIALIZED (SELECT src, count(*) AS n FROM e GROUP BY src)"

# Requires OUT_DEGREES.
PAGERANK = """
gains(id, gain) AS (
    SELECT id, 0.15::DOUBLE FROM v
    UNION ALL
    SELECT e.dst, 0.85 * sum(gain / fan.n)
    FROM gains JOIN e ON e.src = gains.id JOIN fan ON fan.src = gains.id
    WHERE round(gain, 12) > 0.01
    GROUP BY e.dst
),
ranks AS (SELECT id, sum(gain) / avg(sum(gain)) OVER () AS pagerank FROM gains GROUP BY id)"""

# Requires ARCS.
COMMUNITIES = """
votes(step, id, community) AS (
    SELECT 0, id, id FROM v
    UNION ALL
    SELECT step + 1, dst, first(community ORDER BY n DESC, community)
    FROM (
        SELECT step, dst, community, count(*) AS n FROM votes JOIN arcs ON src = id
        WHERE step < 5 GROUP BY ALL
    )
    GROUP BY step, dst
),
communities AS MATERIALIZED (
    SELECT v.id, coalesce(community, v.id) AS community
    FROM v LEFT JOIN (SELECT * FROM votes WHERE step = 5) USING (id)
)"""

CHAIN_GRAPH = """
transitions AS (
    SELECT * FROM chain_edges
    WHERE src IN (SELECT id FROM chain_states) AND dst IN (SELECT id FROM chain_states)
)"""

# Requires CHAIN_GRAPH.
WEIGHT_MATRIX = """
m AS MATERIALIZED (
    SELECT src, dst, sum(weight) AS value FROM transitions
    WHERE isfinite(weight) AND weight > 0 GROUP BY src, dst
)"""

# Requires WEIGHT_MATRIX.
PROBABILITY_MATRIX = """
p AS MATERIALIZED (
    SELECT src, dst, value / sum(value) OVER (PARTITION BY src) AS value FROM m
    UNION ALL
    SELECT id, id, 1 FROM chain_states WHERE id NOT IN (SELECT src FROM m)
)"""

MOVES = """
steps AS (
    SELECT visit_id, state_id AS src,
           lead(state_id) OVER (PARTITION BY visit_id ORDER BY seen_at, step_id) AS dst
    FROM (SELECT DISTINCT * FROM visit_steps)
    WHERE visit_id IS NOT NULL AND state_id IS NOT NULL AND seen_at IS NOT NULL
),
move_counts AS (SELECT src, dst, count(*) AS moves FROM steps WHERE dst IS NOT NULL GROUP BY ALL)"""

LATEST_EDITS = """
winners AS (
    SELECT from_node AS src, to_node AS dst, * EXCLUDE (from_node, to_node)
    FROM prereq_edits
    WHERE edit_kind IN ('put', 'drop')
      AND from_node IS NOT NULL AND to_node IS NOT NULL AND edited_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY edited_at DESC, edit_id DESC) = 1
)"""
