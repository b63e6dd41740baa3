"""DuckDB reference queries for the pathfinding and reachability jobs."""

from edgeloom.jobs.shared_sql import (
    COURSE_GRAPH,
    STRONG_COMPONENT_LABELS,
    LATEST_EDITS,
    build_query,
)

_DISTANCES = """
distances(src, dst, hops) USING KEY (src, dst) AS (
    SELECT id, id, 0 FROM v
    UNION ALL
    SELECT DISTINCT d.src, e.dst, d.hops + 1
    FROM distances d JOIN e ON e.src = d.dst
    ANTI JOIN recurring.distances known ON known.src = d.src AND known.dst = e.dst
)"""

_MIN_HOPS = """
least_hops AS (
    SELECT min(hops) AS hops FROM distances JOIN v a ON a.id = src JOIN v b ON b.id = dst
    WHERE a.code = 'HYDR 101' AND b.code = 'HYDR 690'
)"""

SHORTEST_PATHS_BETWEEN = build_query(
    COURSE_GRAPH,
    _DISTANCES,
    _MIN_HOPS,
    """
    walks(from_id, to_id, hops, path) AS (
        SELECT id, id, 0, id::VARCHAR FROM v WHERE code = 'HYDR 101'
        UNION ALL
        SELECT from_id, dst, hops + 1, path || '>' || dst
        FROM walks JOIN e ON src = to_id WHERE hops < (SELECT hops FROM least_hops)
    )""",
    """
    SELECT walks.* FROM walks JOIN least_hops USING (hops) JOIN v ON id = to_id
    WHERE code = 'HYDR 690'
    """,
)

LONGEST_PATH = build_query(
    COURSE_GRAPH,
    STRONG_COMPONENT_LABELS,
    """
    stuck AS (
        SELECT DISTINCT reach.dst AS id FROM reach JOIN strong ON strong.id = reach.src
        WHERE size > 1 OR strong.id IN (SELECT src FROM e WHERE src = dst)
    ),
    walks(id, length, predecessor) AS (
        SELECT id, 0, NULL::BIGINT FROM v ANTI JOIN stuck USING (id)
        UNION
        SELECT dst, length + 1, src FROM walks JOIN e ON src = walks.id
        ANTI JOIN stuck ON stuck.id = dst
    )""",
    """
    SELECT id, false AS blocked, length, predecessor FROM walks
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY length DESC, predecessor) = 1
    UNION ALL SELECT id, true, NULL, NULL FROM stuck
    """,
)

CHEAPEST_PATH = build_query(
    COURSE_GRAPH,
    """
    best(id, route) USING KEY (id) AS (
        SELECT id, {distance: 0::BIGINT, hops: 0, predecessor: NULL::BIGINT}
        FROM v WHERE code IN ('OPEN 100', 'HYDR 101')
        UNION ALL
        SELECT offers.* FROM (
            SELECT dst, min({
                distance: route.distance + effort, hops: route.hops + 1, predecessor: src
            }) AS offer
            FROM best JOIN e ON src = id WHERE effort >= 0 GROUP BY dst
        ) offers
        LEFT JOIN recurring.best known ON known.id = dst
        WHERE known.id IS NULL OR offer < known.route
    )""",
    "SELECT id, route.* FROM best",
)

HOPS_TO_FINAL_COURSE = build_query(
    COURSE_GRAPH,
    _DISTANCES,
    """
    nearest AS (
        SELECT src AS id, min(hops) AS hops, first(dst ORDER BY hops, dst) AS target_id
        FROM distances JOIN v ON v.id = dst WHERE ends_with(code, ' 690') GROUP BY src
    )""",
    "SELECT id, hops, target_id FROM v LEFT JOIN nearest USING (id)",
)

ALL_PREREQUISITES = build_query(
    COURSE_GRAPH,
    _DISTANCES,
    "SELECT src AS prereq_id, dst AS class_id, hops FROM distances WHERE src <> dst",
)

REDUNDANT_PREREQUISITES = build_query(
    COURSE_GRAPH,
    STRONG_COMPONENT_LABELS,
    """
    one_way AS MATERIALIZED (SELECT src, dst FROM reach EXCEPT SELECT dst, src FROM reach)""",
    """
    SELECT e.src, e.dst, min(second.src) AS via
    FROM e JOIN one_way second ON second.dst = e.dst
    SEMI JOIN one_way first ON first.src = e.src AND first.dst = second.src
    GROUP BY ALL
    """,
)

SHORTEST_PATH_STEPS = build_query(
    COURSE_GRAPH,
    _DISTANCES,
    _MIN_HOPS,
    """
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS edge FROM e),
    walks(hops, stops, edges) AS (
        SELECT 0, [id], [0::BIGINT] FROM v WHERE code = 'HYDR 101'
        UNION ALL
        SELECT hops + 1, list_append(stops, dst), list_append(edges, edge)
        FROM walks JOIN numbered ON src = stops[-1] WHERE hops < (SELECT hops FROM least_hops)
    ),
    steps AS (
        SELECT array_to_string(stops, '>') AS path, hops, unnest(range(hops + 1))::INT AS position,
               unnest(stops) AS id, unnest(edges) AS edge
        FROM walks JOIN least_hops USING (hops)
        WHERE stops[-1] IN (SELECT id FROM v WHERE code = 'HYDR 690')
    )""",
    """
    SELECT path, hops, position, v.*, relationship_type, effort, recorded_at
    FROM steps JOIN v USING (id) LEFT JOIN numbered USING (edge)
    """,
)

THESIS_STUDY_PLANS = build_query(
    COURSE_GRAPH,
    STRONG_COMPONENT_LABELS,
    """
    gaps AS MATERIALIZED (
        SELECT DISTINCT src, dst, (a.component <> b.component)::INT AS gap
        FROM e JOIN strong a ON a.id = src JOIN strong b ON b.id = dst
    ),
    terms(id, term) AS (
        SELECT id, 1 FROM v UNION SELECT dst, term + gap FROM terms JOIN gaps ON src = id
    ),
    earliest AS MATERIALIZED (SELECT id, max(term) AS term FROM terms GROUP BY id),
    ways(target_id, id, term) AS (
        SELECT id, id, term FROM v JOIN earliest USING (id) WHERE ends_with(code, ' 690')
        UNION SELECT target_id, src, term - gap FROM ways JOIN gaps ON dst = id
    ),
    latest AS (SELECT target_id, id, min(term) AS latest_term FROM ways GROUP BY ALL)""",
    """
    SELECT target_id, id, code, term AS earliest_term, latest_term, term = latest_term AS critical,
           coalesce(sum(credits) OVER (PARTITION BY target_id), 0)::BIGINT AS plan_credits
    FROM latest JOIN earliest USING (id) JOIN v USING (id)
    """,
)

PREREQUISITE_EDIT_IMPACT = build_query(
    COURSE_GRAPH,
    LATEST_EDITS,
    """
    versions AS MATERIALIZED (
        SELECT src, dst, false AS is_new FROM e
        UNION SELECT src, dst, true FROM e ANTI JOIN winners USING (src, dst)
        UNION SELECT src, dst, true FROM winners
        WHERE edit_kind = 'put' AND src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
    ),
    reach(src, dst, is_new) AS (
        SELECT * FROM versions
        UNION
        SELECT reach.src, step.dst, step.is_new
        FROM reach JOIN versions step ON step.src = reach.dst AND step.is_new = reach.is_new
    ),
    compared AS (
        SELECT src, dst, bool_or(NOT is_new) AS was, bool_or(is_new) AS will FROM reach GROUP BY ALL
    )""",
    """
    SELECT id, code,
           count(*) FILTER (src <> dst AND was AND will) AS kept,
           count(*) FILTER (src <> dst AND NOT was) AS gained,
           count(*) FILTER (src <> dst AND NOT will) AS lost,
           count(*) FILTER (src = dst AND was) > 0 AS on_cycle_before,
           count(*) FILTER (src = dst AND will) > 0 AS on_cycle_after
    FROM v LEFT JOIN compared ON dst = id GROUP BY id, code
    """,
)
