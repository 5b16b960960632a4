"""Shared common table expressions (CTEs) for building the DuckDB reference queries.

The SQL follows the definitions as directly as possible and is intended for small inputs.
"""

from __future__ import annotations

EDGES_CTE = "edges AS (FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

LINES_CTE = r"""
fields AS (
    SELECT *, string_split(regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') f
    FROM edge_lines),
lines AS (
    SELECT file_name, line_no,
           CASE WHEN f = [''] THEN 'blank'
                WHEN len(f) = 1 THEN 'one_field'
                WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') THEN 'not_integer'
                WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'not_integer'
                WHEN try_cast(f[1] AS BIGINT) IS NULL OR try_cast(f[2] AS BIGINT) IS NULL
                    THEN 'overflow'
                ELSE 'ok' END AS status,
           if(status = 'ok', try_cast(f[1] AS BIGINT), NULL) AS src,
           if(status = 'ok', try_cast(f[2] AS BIGINT), NULL) AS dst
    FROM fields),
edges AS (SELECT src, dst FROM lines WHERE status = 'ok')"""

DEGREES_CTE = """
degrees AS (
    SELECT id,
           (SELECT count(*) FROM edges WHERE src = id AND dst != id) AS out_degree,
           (SELECT count(*) FROM edges WHERE dst = id AND src != id) AS in_degree,
           (SELECT count(DISTINCT src) FROM edges WHERE dst = id AND src != id) AS distinct_sources,
           (SELECT count(*) FROM edges WHERE src = id AND dst = id) AS self_loops
    FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges))"""

CHANGES_CTE = """
changes AS (
    SELECT DISTINCT * FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND op IN ('put', 'remove'))"""

REFERENCES_CTE = """
entries AS (
    SELECT file_path, tenant_id, stored_at, unnest(recipe) AS chunk_hash,
           generate_subscripts(recipe, 1) AS seq
    FROM stored_files),
refs AS (SELECT entries.*, chunk_size FROM entries JOIN stored_chunks USING (chunk_hash))"""

COMMANDS_CTE = """
log AS (
    SELECT *, row_number() OVER (ORDER BY issued_at, command_id) AS place,
           coalesce(verb = 'upload' AND file_path IS NOT NULL AND content IS NOT NULL
                    AND min_size > 0 AND modulus > 0 AND max_size >= min_size
                    AND min_size % 2 = 0 AND modulus % 2 = 0 AND max_size % 2 = 0,
                    false) AS is_upload
    FROM (SELECT DISTINCT * FROM store_commands)),
changes AS (
    SELECT *, lead(place) OVER (PARTITION BY file_path ORDER BY place) AS end_place
    FROM log WHERE is_upload OR verb = 'delete' AND file_path IS NOT NULL),
uploads AS (FROM changes WHERE is_upload)"""


def total(expr: str, where: str = "true") -> str:
    """Build a SQL sum cast to ``BIGINT`` that returns 0 when no rows match."""
    return f"coalesce(sum({expr}) FILTER ({where}), 0)::BIGINT"


def utc_trunc_sql(period: str, timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the start date of its UTC day, week or month."""
    return f"date_trunc('{period}', make_timestamp(epoch_us({timestamp})))::DATE"


def recipe_checksum_sql(hashes: str) -> str:
    """Build SQL for the MD5 checksum of a list of hashes joined with commas."""
    return f"md5(coalesce(array_to_string({hashes}, ','), ''))"


DEDUP_RATIO_SQL = (
    "((200 * logical_bytes + unique_bytes) // (2 * nullif(unique_bytes, 0))) / 100"
)


def build_pagerank_cte(
    name: str = "ranks",
    edges: str = "SELECT 0, src, dst, 1 FROM edges",
    iterations: int = 5,
    alpha: str = "0.15",
    is_target: str = "true",
    start: str = "jump",
) -> str:
    """Build unrolled PageRank CTEs for each graph ``g`` in ``(g, src, dst, weight)`` edge rows.

    The result is ``name(g, id, rank)``, and ``name_<i>`` holds the terms of iteration ``i``. The
    ``is_target`` predicate selects the vertices in the teleport set.
    """
    iteration_ctes = [f"""
{name}_{i + 1} AS MATERIALIZED (
    SELECT g, id, jump, dangling, r.rank AS before, coalesce(arrived, 0) AS incoming,
           sum(if(dangling, r.rank, 0)) OVER (PARTITION BY g) AS lost,
           {alpha} * jump + (1 - {alpha}) * (incoming + lost * jump) AS rank
    FROM (SELECT g, id, jump, dangling, rank FROM {name}_{i}) r LEFT JOIN (
        SELECT l.g, dst AS id, sum(rank * share) AS arrived
        FROM {name}_links l JOIN {name}_{i} s ON s.g = l.g AND s.id = src GROUP BY 1, 2
    ) USING (g, id))""" for i in range(iterations)]
    return f"""
{name}_edges(g, src, dst, weight) AS MATERIALIZED ({edges}),
{name}_links AS MATERIALIZED (
    SELECT g, src, dst, weight / sum(weight) OVER (PARTITION BY g, src) AS share
    FROM {name}_edges WHERE src != dst AND weight > 0),
{name}_vertices AS (
    SELECT g, id, coalesce({is_target}, false)::INT AS target,
           NOT EXISTS (FROM {name}_links l WHERE l.g = v.g AND src = id) AS dangling
    FROM (SELECT g, src AS id FROM {name}_edges UNION SELECT g, dst FROM {name}_edges) v),
{name}_0 AS MATERIALIZED (
    SELECT *, {start} AS rank FROM (
        SELECT *, target / greatest(sum(target) OVER (PARTITION BY g), 1) AS jump
        FROM {name}_vertices) v),
{",".join(iteration_ctes)},
{name} AS (SELECT g, id, rank FROM {name}_{iterations})"""


# 257**k = 1 + 256k (mod 65536), so two rolling sums give the fingerprint when q divides 65536.
_SUMMED_FINGERPRINT = "(sum(b) OVER w) * (1 + 256 * p) - 256 * sum(b * p) OVER w"
_POLYNOMIAL_FINGERPRINT = (
    "list_reduce(list(b) OVER w, lambda value, digit: (value * 257 + digit) % q)"
)


def chunked(objects_sql: str, any_modulus: bool = False) -> str:
    """Build the content-defined chunking CTEs ``anchors(k, p)`` and ``pieces(k, seq, ...)``.

    ``objects_sql`` must return ``(k, content, m, q, longest)`` rows. Unless ``any_modulus`` is set,
    the modulus ``q`` must divide 65536. The enclosing query must use ``WITH RECURSIVE``.
    """
    fingerprint = _POLYNOMIAL_FINGERPRINT if any_modulus else _SUMMED_FINGERPRINT
    return f"""
objects AS MATERIALIZED (
    SELECT *, octet_length(content) AS n, row_number() OVER () AS object_no
    FROM ({objects_sql}) o(k, content, m, q, longest) WHERE content IS NOT NULL),
bytes AS (
    SELECT * EXCLUDE (x), (('0x' || x)::BIGINT + 128) % 256 - 128 AS b FROM (
        SELECT object_no, m, q, unnest(range(1, n + 1)) AS p,
               unnest(regexp_extract_all(hex(content), '..')) AS x
        FROM objects)),
passes AS MATERIALIZED (
    SELECT object_no, p, p >= m AND ((({fingerprint}) % q + q) % q) & (q - 1) = 0 AS is_anchor
    FROM bytes WINDOW w AS (PARTITION BY object_no ORDER BY p ROWS m - 1 PRECEDING)),
anchors AS (SELECT k, p FROM passes JOIN objects USING (object_no) WHERE is_anchor AND p < n),
marks AS MATERIALIZED (
    SELECT object_no, m, longest, n, string_agg(if(is_anchor, 'x', '.'), '' ORDER BY p) AS marks
    FROM passes JOIN objects USING (object_no) GROUP BY ALL),
cuts(object_no, seq, lo, hi) AS (
    SELECT object_no, -1, 0::BIGINT, 0::BIGINT FROM objects
    UNION ALL
    SELECT object_no, seq + 1, hi,
           least(hi + m - 1 + nullif(strpos(marks[hi + m:hi + longest], 'x'), 0), hi + longest, n)
    FROM cuts JOIN marks USING (object_no) WHERE hi < n),
pieces AS MATERIALIZED (
    SELECT k, seq, lo AS byte_offset, (hi - lo)::INT AS chunk_size,
           md5(content[lo + 1:hi]) AS chunk_hash, hi = n AS is_last
    FROM cuts JOIN objects USING (object_no) WHERE seq >= 0),
recipes AS (
    SELECT k, n AS n_bytes, coalesce(list(chunk_hash ORDER BY seq) FILTER (seq >= 0), []) AS recipe
    FROM objects LEFT JOIN pieces USING (k) GROUP BY ALL)"""


SOURCE_CHUNKS_CTE = chunked(
    "SELECT file_path, content, 16, 512, 1024 FROM source_files"
)
UPLOAD_CHUNKS_CTE = chunked(
    "SELECT command_id, content, min_size, modulus, max_size FROM uploads",
    any_modulus=True,
)
IMAGE_CHUNKS_CTE = chunked("""
    SELECT image_id, unhex(string_agg(hex(block_data), '' ORDER BY block_no)), 16, 512, 1024
    FROM (SELECT DISTINCT * FROM image_blocks) GROUP BY image_id""")
