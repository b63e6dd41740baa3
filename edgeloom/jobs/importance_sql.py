"""DuckDB reference queries for the ranking and community detection jobs."""

from edgeloom.jobs.shared_sql import (
    ARCS,
    COMMUNITIES,
    COURSE_GRAPH,
    OUT_DEGREES,
    PAGERANK,
    build_query,
)

COURSE_PAGERANK = build_query(
    COURSE_GRAPH,
    OUT_DEGREES,
    PAGERANK,
    "SELECT id, pagerank, dept, code, label FROM ranks JOIN v USING (id)",
)

PAGERANK_EDGE_WEIGHTS = build_query(
    COURSE_GRAPH,
    OUT_DEGREES,
    "SELECT src, dst, 1 / n AS weight FROM e JOIN fan USING (src)",
)

RANKED_GRAPH_FLOWS = build_query(
    COURSE_GRAPH,
    OUT_DEGREES,
    PAGERANK,
    "ranked AS MATERIALIZED (SELECT id, code, pagerank FROM ranks JOIN v USING (id))",
    """
    SELECT e.*, a.code AS src_code, b.code AS dst_code,
           a.pagerank AS src_pagerank, b.pagerank AS dst_pagerank, 1 / n AS weight,
           a.pagerank / n / sum(a.pagerank / n) OVER (PARTITION BY dst) AS inflow_share
    FROM e JOIN fan USING (src) JOIN ranked a ON a.id = src JOIN ranked b ON b.id = dst
    """,
)

PAGERANK_FIXED_STEPS = build_query(
    COURSE_GRAPH,
    OUT_DEGREES,
    """
    shares AS (
        SELECT src, dst, 1 / n AS share FROM e JOIN fan USING (src)
        UNION ALL SELECT id, id, 0 FROM v
    ),
    ranks(step, id, rank) AS (
        SELECT 0, id, 1::DOUBLE FROM v
        UNION ALL
        SELECT step + 1, dst, 0.15 + 0.85 * sum(rank * share)
        FROM ranks JOIN shares ON src = id WHERE step < 7 GROUP BY step, dst
    )""",
    "SELECT id, rank / avg(rank) OVER () AS pagerank FROM ranks WHERE step = 7",
)

TOP_RANKED_PER_DEPARTMENT = build_query(
    COURSE_GRAPH,
    OUT_DEGREES,
    PAGERANK,
    """
    SELECT dept,
           (row_number() OVER (PARTITION BY dept ORDER BY round(pagerank, 6) DESC, id))::INT
               AS position,
           id, code, pagerank
    FROM ranks JOIN v USING (id) WHERE dept IS NOT NULL QUALIFY position <= 5
    """,
)

LABEL_PROPAGATION = build_query(
    COURSE_GRAPH,
    ARCS,
    COMMUNITIES,
    "SELECT id, dept, code, label AS classname, community FROM v JOIN communities USING (id)",
)

COMMUNITY_PROFILES = build_query(
    COURSE_GRAPH,
    ARCS,
    COMMUNITIES,
    """
    borders AS (
        SELECT a.community, count(*) FILTER (a.community = b.community) // 2 AS inside,
               count(*) FILTER (a.community <> b.community) AS outside
        FROM arcs JOIN communities a ON a.id = src JOIN communities b ON b.id = dst
        GROUP BY a.community
    ),
    departments AS (
        SELECT community, first(dept ORDER BY n DESC, dept) AS top_dept
        FROM (
            SELECT community, dept, count(*) AS n FROM communities JOIN v USING (id)
            WHERE dept IS NOT NULL GROUP BY ALL
        )
        GROUP BY community
    )""",
    """
    SELECT community, members, coalesce(inside, 0) AS inner_edges,
           coalesce(outside, 0) AS outer_edges, top_dept
    FROM (SELECT community, count(*) AS members FROM communities GROUP BY community)
    LEFT JOIN borders USING (community) LEFT JOIN departments USING (community)
    """,
)
