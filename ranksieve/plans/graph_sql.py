"""DuckDB reference SQL for the queries in ``graph``."""

from ranksieve.plans.shared_sql import (
    CHANGES_CTE,
    DEGREES_CTE,
    EDGES_CTE,
    LINES_CTE,
    total,
)

EDGE_LINE_PARSE = f"WITH {LINES_CTE} FROM lines"

EDGE_FILE_STRICT_LOAD = f"""
WITH {LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status != 'ok') AS n_invalid,
       min(line_no) FILTER (status != 'ok') AS first_invalid_line,
       n_invalid = 0 AS accepted, if(accepted, n_lines, 0) AS n_loaded
FROM lines GROUP BY file_name"""

ADJACENCY_FROM_TEXT = f"""
WITH {LINES_CTE}
SELECT id, count(dst) AS out_degree, coalesce(string_agg(dst, ',' ORDER BY dst), '') AS neighbours
FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
LEFT JOIN (FROM edges WHERE src != dst) ON src = id
GROUP BY id"""

EDGE_CHANGES_MERGE = f"""
WITH {EDGES_CTE}, {CHANGES_CTE}
SELECT src, dst, count(*) AS n_edges, sum(weight)::BIGINT AS total_weight, NULL::BIGINT AS change_id
FROM edges ANTI JOIN changes USING (src, dst) GROUP BY src, dst
UNION ALL
SELECT src, dst, 1, weight, change_id FROM changes
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
        AND op = 'put'"""

GRAPH_VERTICES = (
    f"WITH {EDGES_CTE} SELECT src AS id FROM edges UNION SELECT dst FROM edges"
)

GRAPH_VERTEX_DEGREES = f"""
WITH {EDGES_CTE}, {DEGREES_CTE} SELECT *, out_degree = 0 AS is_dangling FROM degrees"""

GRAPH_LINKS = """
SELECT src, dst, count(*) AS n_links, (sum(n_links) OVER (PARTITION BY src))::BIGINT AS out_degree,
       n_links / out_degree AS probability
FROM graph_edges WHERE src != dst GROUP BY src, dst"""

GRAPH_SUMMARY = f"""
WITH {EDGES_CTE}, {DEGREES_CTE}
SELECT (SELECT count(*) FROM graph_edges) AS n_rows, (SELECT count(*) FROM edges) AS n_edges,
       count(*) AS n_vertices, (SELECT count(*) FROM edges WHERE src != dst) AS n_links,
       {total("self_loops")} AS n_self_loops,
       (SELECT count(DISTINCT (src, dst)) FROM edges WHERE src != dst) AS n_distinct_links,
       count(*) FILTER (out_degree = 0) AS n_dangling,
       count(*) FILTER (in_degree = 0) AS n_unlinked,
       coalesce(max(out_degree), 0) AS max_out_degree, coalesce(max(in_degree), 0) AS max_in_degree
FROM degrees"""

# A component's minimum vertex has no smaller neighbour, so traversal starts only at such vertices.
GRAPH_COMPONENTS = f"""
WITH RECURSIVE {EDGES_CTE},
ties(a, b) AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
joined(root, id) AS (
    SELECT a, a FROM ties GROUP BY a HAVING a <= min(b)
    UNION
    SELECT min(root), b FROM joined JOIN ties ON a = id WHERE b > root GROUP BY b)
SELECT id, min(root) AS component_id, count(*) OVER (PARTITION BY min(root)) AS component_size
FROM joined GROUP BY id"""

GRAPH_RANK_TRAPS = """
WITH RECURSIVE
links AS MATERIALIZED (SELECT DISTINCT src, dst FROM graph_edges WHERE src != dst),
draining(id) AS (
    SELECT dst FROM links WHERE dst NOT IN (SELECT src FROM links)
    UNION
    SELECT src FROM draining JOIN links ON dst = id),
reaches(id, other) AS (
    SELECT src, dst FROM links WHERE src NOT IN (FROM draining)
    UNION
    SELECT id, dst FROM reaches JOIN links ON src = other),
trapped AS (
    SELECT r.id, min(r.other) AS trap_id, count(*) AS trap_size
    FROM reaches r LEFT JOIN reaches back ON back.id = r.other AND back.other = r.id
    GROUP BY r.id HAVING count(back.id) = count(*)),
feeders AS (
    SELECT trap_id, count(DISTINCT src) AS n FROM links JOIN trapped ON id = dst
    WHERE src NOT IN (SELECT id FROM trapped) GROUP BY trap_id)
SELECT id, trap_id, trap_size, coalesce(n, 0) AS n_feeders
FROM trapped LEFT JOIN feeders USING (trap_id)"""

# ``remaining`` lists the vertices left at each layer; a vertex's layer is the last it appears in.
GRAPH_DANGLING_PEEL = f"""
WITH RECURSIVE {EDGES_CTE},
links AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges WHERE src != dst),
remaining(id, layer, n_before) AS (
    SELECT id, 1, -1::BIGINT FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
    UNION ALL
    SELECT DISTINCT src, layer + 1, n
    FROM (SELECT *, count(*) OVER () AS n FROM remaining) JOIN links ON dst = id
    WHERE n != n_before)
SELECT id, max(layer) AS layer
FROM (SELECT *, count(*) OVER (PARTITION BY layer) AS n FROM remaining)
GROUP BY id HAVING bool_and(n != n_before)"""
