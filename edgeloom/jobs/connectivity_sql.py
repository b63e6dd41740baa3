"""DuckDB reference queries for the connectivity jobs."""

from edgeloom.jobs.shared_sql import (
    ARCS,
    COURSE_GRAPH,
    DEGREES,
    STRONG_COMPONENT_LABELS,
    WEAK_COMPONENT_LABELS,
    build_query,
)

_REQUIRED_GRAPH = """
v AS (SELECT node AS id FROM courses WHERE credits > 2),
e AS (
    SELECT from_node AS src, to_node AS dst FROM prereqs
    WHERE from_node IN (SELECT id FROM v) AND to_node IN (SELECT id FROM v)
      AND translate(trim(relationship_type, ' '), 'requid', 'REQUID') = 'REQUIRED'
)"""

_COMPONENT_LINKS = """
links AS (
    SELECT a.component AS src_component, b.component AS dst_component, count(*) AS edges
    FROM e JOIN strong a ON a.id = src JOIN strong b ON b.id = dst GROUP BY ALL
)"""

COURSE_CONNECTIVITY_REPORT = build_query(
    COURSE_GRAPH,
    ARCS,
    WEAK_COMPONENT_LABELS,
    """
    SELECT id, code, component, count(*) OVER (PARTITION BY component) AS component_size,
           id NOT IN (SELECT src FROM arcs) AS isolated
    FROM v JOIN weak USING (id)
    """,
)

COMPONENT_SIZES = build_query(
    COURSE_GRAPH,
    ARCS,
    WEAK_COMPONENT_LABELS,
    "SELECT component, count(*) AS size FROM weak GROUP BY ALL",
)

SINGLETON_COMPONENTS = build_query(
    COURSE_GRAPH,
    ARCS,
    WEAK_COMPONENT_LABELS,
    """
    SELECT id, dept, code, label, id IN (SELECT src FROM e WHERE src = dst) AS has_loop
    FROM v JOIN weak USING (id) QUALIFY count(*) OVER (PARTITION BY component) = 1
    """,
)

DROP_ISOLATED_COURSES = build_query(
    COURSE_GRAPH, ARCS, "SELECT * FROM v WHERE id IN (SELECT src FROM arcs)"
)

REQUIRED_SUBGRAPH_COMPONENTS = build_query(
    _REQUIRED_GRAPH,
    ARCS,
    WEAK_COMPONENT_LABELS,
    DEGREES,
    "SELECT id, degree, component FROM degrees JOIN weak USING (id) WHERE degree > 0",
)

STRONG_COMPONENTS = build_query(
    COURSE_GRAPH,
    STRONG_COMPONENT_LABELS,
    """
    SELECT id, code, component, size > 1 OR id IN (SELECT src FROM e WHERE src = dst) AS on_cycle
    FROM v JOIN strong USING (id)
    """,
)

STRONG_COMPONENT_SIZES = build_query(
    COURSE_GRAPH,
    STRONG_COMPONENT_LABELS,
    _COMPONENT_LINKS,
    """
    SELECT component, size, coalesce(edges, 0) AS inner_edges
    FROM strong LEFT JOIN links ON src_component = id AND dst_component = id WHERE id = component
    """,
)

CONDENSATION_GRAPH = build_query(
    COURSE_GRAPH,
    STRONG_COMPONENT_LABELS,
    _COMPONENT_LINKS,
    "SELECT * FROM links WHERE src_component <> dst_component",
)
