"""DuckDB reference queries for the loading jobs."""

from edgeloom.jobs.shared_sql import LATEST_EDITS, build_query

_LINES = r"""
raw_lines AS (
    SELECT file_name, kind, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS parts FROM graph_files)
),
lines AS MATERIALIZED (
    SELECT *,
           [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f,
           [if(regexp_full_match(x, '[+-]?[0-9]+'), TRY_CAST(x AS BIGINT), NULL)
            FOR x IN f] AS whole,
           [if(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
               TRY_CAST(x AS DOUBLE), NULL)
            FOR x IN f] AS fraction
    FROM raw_lines WHERE line_number > 1 AND line <> ''
)"""

_UPLOADED_COURSES = """
uploads AS (
    SELECT * FROM (
        SELECT DISTINCT whole[1] AS id, f[2] AS dept, f[3] AS code, f[4] AS label
        FROM lines WHERE kind = 'courses' AND len(f) = 4 AND whole[1] IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)"""

_UPLOADED_STATES = """
states AS (
    SELECT * FROM (
        SELECT DISTINCT f[1] AS id, f[2] AS name
        FROM lines WHERE kind = 'chain_states' AND len(f) = 2 AND f[1] IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)"""

LOAD_COURSE_FILES = build_query(_LINES, _UPLOADED_COURSES, "SELECT * FROM uploads")

LOAD_PREREQUISITE_FILES = build_query(
    _LINES,
    """
    SELECT file_name, whole[1] AS src, whole[2] AS dst, f[3] AS relationship_type
    FROM lines WHERE kind = 'prereqs' AND len(f) = 3 AND src IS NOT NULL AND dst IS NOT NULL
    """,
)

LOAD_CHAIN_FILES = build_query(
    _LINES,
    _UPLOADED_STATES,
    """
    SELECT a.id AS src, b.id AS dst, fraction[3] AS weight, a.name AS src_name, b.name AS dst_name
    FROM lines JOIN states a ON a.id = f[1] JOIN states b ON b.id = f[2]
    WHERE kind = 'chain_edges' AND len(f) = 3 AND fraction[3] BETWEEN 0 AND 1
    """,
)

REJECTED_UPLOAD_LINES = build_query(
    _LINES,
    _UPLOADED_COURSES,
    _UPLOADED_STATES,
    """
    judged AS (
        SELECT file_name, line_number::INT AS line_number, line, CASE kind
            WHEN 'courses' THEN CASE
                WHEN len(f) <> 4 THEN 'wrong_field_count'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN whole[1] IS NULL THEN 'invalid_id'
                WHEN whole[1] NOT IN (SELECT id FROM uploads) THEN 'conflicting_id' END
            WHEN 'prereqs' THEN CASE
                WHEN len(f) <> 3 THEN 'wrong_field_count'
                WHEN f[1] IS NULL THEN 'missing_src'
                WHEN whole[1] IS NULL THEN 'invalid_src'
                WHEN f[2] IS NULL THEN 'missing_dst'
                WHEN whole[2] IS NULL THEN 'invalid_dst' END
            WHEN 'chain_states' THEN CASE
                WHEN len(f) <> 2 THEN 'wrong_field_count'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN f[1] NOT IN (SELECT id FROM states) THEN 'conflicting_id' END
            WHEN 'chain_edges' THEN CASE
                WHEN len(f) <> 3 THEN 'wrong_field_count'
                WHEN f[1] IS NULL THEN 'missing_src'
                WHEN f[2] IS NULL THEN 'missing_dst'
                WHEN f[3] IS NULL THEN 'missing_weight'
                WHEN fraction[3] IS NULL THEN 'invalid_weight'
                WHEN fraction[3] NOT BETWEEN 0 AND 1 THEN 'weight_out_of_range'
                WHEN f[1] NOT IN (SELECT id FROM states) THEN 'unknown_src'
                WHEN f[2] NOT IN (SELECT id FROM states) THEN 'unknown_dst' END
            END AS reason
        FROM lines
    )""",
    "SELECT * FROM judged WHERE reason IS NOT NULL",
)

COURSE_GRAPH_BUILD = """
    SELECT from_node AS src, to_node AS dst, relationship_type, effort, recorded_at,
           CASE WHEN from_node IS NULL OR to_node IS NULL THEN 'null_end'
                WHEN from_node NOT IN (SELECT node FROM courses) THEN 'unknown_src'
                WHEN to_node NOT IN (SELECT node FROM courses) THEN 'unknown_dst'
                ELSE 'ok' END AS status
    FROM prereqs
"""

COURSE_CATALOG_UPSERT = build_query(
    _LINES,
    _UPLOADED_COURSES,
    """
    SELECT u.id, u.dept, u.code, u.label, c.credits,
           CASE WHEN c.node IS NULL THEN 'inserted'
                WHEN u.dept IS DISTINCT FROM c.dept OR u.code IS DISTINCT FROM c.code
                  OR u.label IS DISTINCT FROM c.label THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM uploads u LEFT JOIN courses c ON c.node = u.id
    UNION ALL
    SELECT node, dept, code, label, credits, 'unchanged'
    FROM courses WHERE node NOT IN (SELECT id FROM uploads)
    """,
)

PREREQUISITE_EDIT_MERGE = build_query(
    LATEST_EDITS,
    """
    SELECT src, dst, relationship_type, effort, edited_at AS recorded_at
    FROM winners WHERE edit_kind = 'put'
    UNION ALL
    SELECT from_node, to_node, relationship_type, effort, recorded_at
    FROM prereqs ANTI JOIN winners ON src = from_node AND dst = to_node
    """,
)

INDEX_NUMERIC_COLUMNS = """
    SELECT from_node AS src, to_node AS dst, effort,
           dense_rank() OVER (ORDER BY from_node::VARCHAR DESC) - 1 AS src_index,
           dense_rank() OVER (ORDER BY to_node::VARCHAR DESC) - 1 AS dst_index,
           dense_rank() OVER (ORDER BY effort::VARCHAR DESC) - 1 AS effort_index
    FROM prereqs WHERE from_node IS NOT NULL AND to_node IS NOT NULL AND effort IS NOT NULL
"""
