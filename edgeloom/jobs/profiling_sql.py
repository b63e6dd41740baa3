"""DuckDB reference queries for the profiling jobs."""

from edgeloom.jobs.shared_sql import (
    ARCS,
    CHAIN_GRAPH,
    COURSE_GRAPH,
    DEGREES,
    build_query,
)

_BOTH_GRAPHS = """
graphs AS (SELECT unnest(['course', 'chain']) AS graph),
ids AS (
    SELECT 'course' AS graph, node::VARCHAR AS id FROM courses
    UNION ALL SELECT 'chain', id FROM chain_states
),
edge_rows AS (
    SELECT *,
           src IN (SELECT id FROM ids WHERE ids.graph = r.graph AND id IS NOT NULL) AS src_known,
           dst IN (SELECT id FROM ids WHERE ids.graph = r.graph AND id IS NOT NULL) AS dst_known
    FROM (
        SELECT 'course' AS graph, from_node::VARCHAR AS src, to_node::VARCHAR AS dst FROM prereqs
        UNION ALL SELECT 'chain', src, dst FROM chain_edges
    ) r
)"""

_BY_DIRECTION = """
directed AS (
    SELECT id, unnest(['in', 'out', 'total']) AS direction,
           unnest([in_degree, out_degree, degrees.degree]) AS degree
    FROM degrees
)"""

GRAPH_VALIDATION_REPORT = build_query(
    _BOTH_GRAPHS,
    """
    counts AS (
        SELECT * FROM graphs
        LEFT JOIN (
            SELECT graph, count(*) - count(id) AS null_id,
                   count(id) - count(DISTINCT id) AS duplicate_id
            FROM ids GROUP BY graph
        ) USING (graph)
        LEFT JOIN (
            SELECT graph,
                   count(*) FILTER (src IS NULL OR dst IS NULL) AS null_end,
                   count(src) FILTER (NOT src_known) AS unknown_src,
                   count(dst) FILTER (NOT dst_known) AS unknown_dst,
                   count(*) FILTER (src = dst) AS self_loop,
                   count(src || dst) - count(DISTINCT (src, dst)) FILTER (src || dst IS NOT NULL)
                       AS parallel_edge
            FROM edge_rows GROUP BY graph
        ) USING (graph)
    )""",
    """
    SELECT graph, rule, coalesce(n, 0) AS found
    FROM counts UNPIVOT INCLUDE NULLS (n FOR rule IN (
        null_id, duplicate_id, null_end, unknown_src, unknown_dst, self_loop, parallel_edge
    ))
    """,
)

GRAPH_SUMMARY = build_query(
    _BOTH_GRAPHS,
    "e AS (SELECT * FROM edge_rows WHERE src_known AND dst_known)",
    "ins AS (SELECT graph, dst AS id, count(*) AS n FROM e GROUP BY ALL)",
    "outs AS (SELECT graph, src AS id, count(*) AS n FROM e GROUP BY ALL)",
    "lone AS (SELECT * FROM ids ANTI JOIN ins USING (graph, id) ANTI JOIN outs USING (graph, id))",
    """
    SELECT graph,
           (SELECT count(*) FROM ids WHERE graph = g.graph) AS vertices,
           (SELECT count(*) FROM e WHERE graph = g.graph) AS edges,
           (SELECT count(DISTINCT (src, dst)) FROM e WHERE graph = g.graph) AS distinct_pairs,
           (SELECT count(*) FROM e WHERE graph = g.graph AND src = dst) AS loops,
           (SELECT count(*) FROM lone WHERE graph = g.graph) AS isolated,
           coalesce((SELECT max(n) FROM ins WHERE graph = g.graph), 0) AS max_in_degree,
           coalesce((SELECT max(n) FROM outs WHERE graph = g.graph), 0) AS max_out_degree
    FROM graphs g
    """,
)

IN_DEGREES = build_query(
    COURSE_GRAPH,
    DEGREES,
    "SELECT id, in_degree, dept, code, label FROM degrees JOIN v USING (id) WHERE in_degree > 0",
)

OUT_DEGREES = build_query(
    COURSE_GRAPH,
    DEGREES,
    "SELECT id, out_degree, dept, code, label FROM degrees JOIN v USING (id) WHERE out_degree > 0",
)

DEGREE_RANKING = build_query(
    COURSE_GRAPH,
    DEGREES,
    """
    SELECT id, degree, row_number() OVER (ORDER BY degree DESC, id) AS position, dept, code, label
    FROM degrees JOIN v USING (id) WHERE degree > 0
    """,
)

TOP_DEGREE_COURSES = build_query(
    COURSE_GRAPH,
    DEGREES,
    _BY_DIRECTION,
    """
    SELECT direction,
           (row_number() OVER (PARTITION BY direction ORDER BY degree DESC, id))::INT AS position,
           id, code, degree
    FROM directed JOIN v USING (id) WHERE degree > 0 QUALIFY position <= 10
    """,
)

DEGREE_DISTRIBUTION = build_query(
    COURSE_GRAPH,
    DEGREES,
    _BY_DIRECTION,
    """
    SELECT direction, degree, count(*) AS courses,
           (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least
    FROM directed GROUP BY direction, degree
    """,
)

APPROX_DEGREE_QUANTILES = build_query(
    COURSE_GRAPH,
    DEGREES,
    _BY_DIRECTION,
    """
    sorted AS (
        SELECT direction, list(degree ORDER BY degree) AS ascending,
               unnest([500, 900, 990, 999]) AS per_mille
        FROM directed GROUP BY direction
    )""",
    """
    SELECT direction, per_mille, ascending[(len(ascending) * per_mille + 999) // 1000] AS degree
    FROM sorted
    """,
)

SIMPLE_EDGES = build_query(COURSE_GRAPH, "SELECT DISTINCT src, dst FROM e")

UNDIRECTED_EDGES = build_query(
    CHAIN_GRAPH,
    "SELECT DISTINCT least(src, dst) AS a_id, greatest(src, dst) AS b_id FROM transitions",
)

WEIGHTED_EDGES = """
    SELECT src, dst, sum(weight) AS weight, a.state_name AS src_name, b.state_name AS dst_name
    FROM chain_edges JOIN chain_states a ON a.id = src JOIN chain_states b ON b.id = dst
    GROUP BY ALL
"""

MESSAGES_TO_DESTINATION = build_query(
    COURSE_GRAPH,
    """
    SELECT dst AS id, count(*) AS messages, sum(credits)::BIGINT AS total_credits,
           avg(credits) AS avg_credits
    FROM e JOIN v ON v.id = src WHERE credits IS NOT NULL GROUP BY dst
    """,
)

MESSAGES_BOTH_WAYS = build_query(
    COURSE_GRAPH,
    ARCS,
    """
    heard AS (
        SELECT dst, dept, count(*) AS n FROM arcs JOIN v ON id = src
        WHERE dept IS NOT NULL GROUP BY ALL
    )""",
    """
    SELECT dst AS id, sum(n)::BIGINT AS messages, count(*) AS depts,
           first(dept ORDER BY n DESC, dept) AS top_dept
    FROM heard GROUP BY dst
    """,
)

DEPARTMENT_FLOW = build_query(
    COURSE_GRAPH,
    """
    SELECT a.dept AS src_dept, b.dept AS dst_dept, count(*) AS edges,
           count(DISTINCT src) AS prerequisites, count(DISTINCT dst) AS classes,
           count(*) / sum(count(*)) OVER (PARTITION BY a.dept) AS share
    FROM e JOIN v a ON a.id = src JOIN v b ON b.id = dst GROUP BY a.dept, b.dept
    """,
)
