"""DuckDB reference queries for the pattern jobs."""

from itertools import pairwise

from edgeloom.jobs.shared_sql import CHAIN_GRAPH, COURSE_GRAPH, TRIANGLES, build_query


def _build_walk_clause(aliases: str) -> str:
    """Return a FROM clause for the walks a -> b -> ... with edges aliased as ab, bc ..."""
    joins = [
        f"JOIN e {a}{b} ON {a}{b}.src = {a}.id JOIN v {b} ON {b}.id = {a}{b}.dst"
        for a, b in pairwise(aliases)
    ]
    return f"FROM v a {' '.join(joins)}"


def _build_select_list(aliases: str, attribute: str) -> str:
    return ", ".join(
        f"{alias}.{field} AS {alias}_{field}"
        for field in ("id", attribute)
        for alias in aliases
    )


def _build_chain_query(aliases: str, attribute: str, condition: str = "true") -> str:
    select = f"SELECT {_build_select_list(aliases, attribute)} {_build_walk_clause(aliases)} WHERE {condition}"
    return build_query(COURSE_GRAPH, select)


def _build_audit_query(pattern: str, aliases: str, condition: str = "true") -> str:
    return f"""
    SELECT '{pattern}' AS pattern, count(*) AS matches,
           count(DISTINCT {aliases[-1]}.id) AS end_courses
    {_build_walk_clause(aliases)} WHERE {condition}
    """


PREREQUISITE_LISTING = build_query(
    COURSE_GRAPH,
    f"""
    SELECT a.id AS prereq_id, a.code AS prereq_code, a.label AS prereq_name,
           b.id AS class_id, b.code AS class_code, b.label AS class_name
    {_build_walk_clause("ab")}
    """,
)

MOTIF_CHAIN3 = _build_chain_query("abc", "label")
MOTIF_CHAIN4 = _build_chain_query("abcd", "label")
MOTIF_CHAIN5 = _build_chain_query("abcde", "code")
MOTIF_CHAIN6 = _build_chain_query("abcdef", "code")
MOTIF_CHAIN5_TO_TARGET = _build_chain_query("abcde", "label", "e.code = 'HYDR 690'")

MOTIF_CYCLE2 = build_query(
    COURSE_GRAPH,
    f"""
    SELECT {_build_select_list("ab", "code")},
           ab.relationship_type AS ab_type, bc.relationship_type AS ba_type
    {_build_walk_clause("abc")} WHERE c.id = a.id
    """,
)

MOTIF_CYCLE3 = build_query(
    COURSE_GRAPH,
    f"SELECT {_build_select_list('abc', 'code')} {_build_walk_clause('abcd')} WHERE d.id = a.id",
)

MOTIF_SHORTCUT = build_query(
    COURSE_GRAPH,
    f"detours AS MATERIALIZED (SELECT {_build_select_list('abc', 'code')} {_build_walk_clause('abc')})",
    """
    SELECT detours.*, relationship_type AS ac_type FROM detours JOIN e ON src = a_id AND dst = c_id
    """,
)

MOTIF_DIAMOND = build_query(
    COURSE_GRAPH,
    """
    routes AS MATERIALIZED (
        SELECT DISTINCT x.src AS a_id, x.dst AS middle, y.dst AS d_id
        FROM e x JOIN e y ON y.src = x.dst
        WHERE x.src <> x.dst AND y.src <> y.dst AND x.src <> y.dst
    )""",
    """
    SELECT a_id, b.middle AS b_id, c.middle AS c_id, d_id
    FROM routes b JOIN routes c USING (a_id, d_id) WHERE b.middle < c.middle
    """,
)

MOTIF_DISTINCT_VERTICES = build_query(
    CHAIN_GRAPH,
    """
    SELECT ab.src AS a_id, ab.dst AS b_id, bc.dst AS c_id,
           ab.weight AS ab_weight, bc.weight AS bc_weight
    FROM transitions ab JOIN transitions bc ON bc.src = ab.dst
    WHERE a_id <> b_id AND b_id <> c_id AND a_id <> c_id
    """,
)

PREREQUISITE_PATTERN_AUDIT = build_query(
    COURSE_GRAPH,
    "UNION ALL".join(
        [
            *(
                _build_audit_query(f"chain{size}", "abcdef"[:size])
                for size in range(2, 7)
            ),
            _build_audit_query("chain5_to_target", "abcde", "e.code = 'HYDR 690'"),
            _build_audit_query("cycle2", "abc", "c.id = a.id"),
            _build_audit_query("cycle3", "abcd", "d.id = a.id"),
        ]
    ),
)

TRIANGLE_COUNT = build_query(
    COURSE_GRAPH,
    TRIANGLES,
    "SELECT id, triangles.triangles, dept, code, label FROM triangles JOIN v USING (id)",
)

CLUSTERING_COEFFICIENTS = build_query(
    COURSE_GRAPH,
    TRIANGLES,
    "ends AS (SELECT unnest([a, b]) AS id FROM sides)",
    "around AS (SELECT id, count(*) AS n FROM ends GROUP BY id)",
    """
    SELECT id, coalesce(n, 0) AS neighbours, coalesce(t.triangles, 0) AS triangles,
           coalesce(t.triangles / (n * (n - 1) / 2), 0) AS coefficient
    FROM v LEFT JOIN around USING (id) LEFT JOIN triangles t USING (id)
    """,
)
