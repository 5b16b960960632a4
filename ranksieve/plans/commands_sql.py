"""DuckDB reference SQL for the queries in ``commands``."""

from ranksieve.plans.shared_sql import (
    COMMANDS_CTE,
    DEDUP_RATIO_SQL,
    UPLOAD_CHUNKS_CTE,
    recipe_checksum_sql,
    total,
)

UPLOAD_CHUNKS_OWN_PARAMETERS = f"""
WITH RECURSIVE {COMMANDS_CTE}, {UPLOAD_CHUNKS_CTE}
SELECT k AS command_id, seq, byte_offset, chunk_size, chunk_hash FROM pieces"""

STORE_COMMAND_REPLAY = f"""
WITH RECURSIVE {COMMANDS_CTE}, {UPLOAD_CHUNKS_CTE}
SELECT file_path, command_id, n_bytes, len(recipe) AS n_chunks,
       {recipe_checksum_sql("recipe")} AS recipe_md5
FROM uploads JOIN recipes ON k = command_id WHERE end_place IS NULL"""

STORE_COMMAND_OUTCOMES = f"""
WITH {COMMANDS_CTE}
SELECT c.command_id,
       CASE WHEN c.is_upload THEN if(u.place IS NULL, 'added', 'replaced')
            WHEN c.verb = 'delete' AND c.file_path IS NOT NULL
                THEN if(u.place IS NULL, 'not_found', 'deleted')
            WHEN c.verb = 'download' AND c.file_path IS NOT NULL AND c.local_name IS NOT NULL
                THEN if(u.place IS NULL, 'not_found', 'downloaded')
            ELSE 'invalid' END AS status,
       if(status = 'invalid', NULL, u.command_id) AS version_id,
       if(status = 'downloaded', md5(u.content), NULL) AS content_md5
FROM log c LEFT JOIN uploads u
     ON u.file_path = c.file_path AND u.place < c.place
        AND c.place <= coalesce(u.end_place, 1e18)"""

_VERSION_COLUMNS = """
u.command_id AS version_id, len(recipe) AS n_chunks, n_bytes, md5(u.content) AS content_md5"""

STORE_COMMAND_DOWNLOADS = f"""
WITH RECURSIVE {COMMANDS_CTE}, {UPLOAD_CHUNKS_CTE}
SELECT c.command_id, {_VERSION_COLUMNS}
FROM log c LEFT JOIN uploads u
     ON u.file_path = c.file_path AND u.place < c.place AND c.place < coalesce(u.end_place, 1e18)
     LEFT JOIN recipes ON k = u.command_id
WHERE c.verb = 'download' AND c.file_path IS NOT NULL AND c.local_name IS NOT NULL"""

STORE_RESTORE_AS_OF = f"""
WITH RECURSIVE {COMMANDS_CTE}, {UPLOAD_CHUNKS_CTE},
latest AS (
    FROM changes WHERE epoch_us(issued_at) <= epoch_us(TIMESTAMP '2024-03-20 12:00:00')
    QUALIFY place = max(place) OVER (PARTITION BY file_path))
SELECT file_path, {_VERSION_COLUMNS} FROM latest u JOIN recipes ON k = command_id"""

STORE_RUNNING_REPORT = f"""
WITH RECURSIVE {COMMANDS_CTE}, {UPLOAD_CHUNKS_CTE},
stored AS (
    SELECT c.command_id, u.command_id AS k
    FROM uploads c JOIN uploads u ON u.place <= c.place AND c.place < coalesce(u.end_place, 1e18)),
held AS (
    SELECT command_id, chunk_hash, chunk_size, count(*) AS n
    FROM stored JOIN pieces USING (k) GROUP BY ALL)
SELECT command_id, n_files, {total("n")} AS logical_chunks, count(n) AS unique_chunks,
       {total("n * chunk_size")} AS logical_bytes, {total("chunk_size")} AS unique_bytes,
       {DEDUP_RATIO_SQL} AS dedup_ratio
FROM (SELECT command_id, count(*) AS n_files FROM stored GROUP BY command_id)
LEFT JOIN held USING (command_id) GROUP BY command_id, n_files"""

STORE_VERSION_HISTORY = f"""
WITH {COMMANDS_CTE}
SELECT command_id, file_path, count(*) FILTER (is_upload) OVER path AS version_no,
       issued_at AS valid_from, lead(issued_at) OVER path AS valid_to,
       lead(verb) OVER path AS ended_by,
       coalesce(lag(is_upload) OVER path AND lag(content) OVER path = content, false) AS unchanged
FROM changes WINDOW path AS (PARTITION BY file_path ORDER BY place) QUALIFY is_upload"""
