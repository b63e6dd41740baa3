"""DuckDB reference query for the full course graph analysis."""

from edgeloom.jobs import shared_sql

COURSE_GRAPH_ANALYSIS = shared_sql.build_query(
    shared_sql.COURSE_GRAPH,
    shared_sql.ARCS,
    shared_sql.DEGREES,
    shared_sql.TRIANGLES,
    shared_sql.WEAK_COMPONENT_LABELS,
    shared_sql.STRONG_COMPONENT_LABELS,
    shared_sql.OUT_DEGREES,
    shared_sql.PAGERANK,
    shared_sql.COMMUNITIES,
    """
    SELECT id, code, label, in_degree, out_degree, coalesce(t.triangles, 0) AS triangles,
           weak.component, strong.component AS strong_component, pagerank, community
    FROM v JOIN degrees USING (id) JOIN weak USING (id) JOIN strong USING (id)
    JOIN ranks USING (id) JOIN communities USING (id) LEFT JOIN triangles t USING (id)
    """,
)
