"""DuckDB reference SQL for the queries in ``store``."""

from ranksieve.plans.shared_sql import (
    COMMANDS_CTE,
    IMAGE_CHUNKS_CTE,
    DEDUP_RATIO_SQL,
    REFERENCES_CTE,
    SOURCE_CHUNKS_CTE,
    UPLOAD_CHUNKS_CTE,
    recipe_checksum_sql,
    chunked,
    total,
    utc_trunc_sql,
)

_AFTER_UPLOAD_CTE = f"""{SOURCE_CHUNKS_CTE},
final AS (
    SELECT coalesce(k, file_path) AS file_path, coalesce(r.recipe, s.recipe) AS recipe,
           CASE WHEN k IS NULL THEN 'kept' WHEN s.file_path IS NULL THEN 'added'
                ELSE 'replaced' END AS state
    FROM recipes r FULL JOIN stored_files s ON file_path = k)"""

_RESTORED_FILES_CTE = f"""{REFERENCES_CTE},
rebuilt AS (
    SELECT file_path, count(seq) AS n_entries, count(seq) = count(chunk_data) AS is_complete,
           count(seq) = count(*) FILTER (md5(chunk_data) = chunk_hash) AS is_sound,
           unhex(coalesce(string_agg(hex(chunk_data), '' ORDER BY seq), '')) AS content
    FROM stored_files LEFT JOIN entries USING (file_path) LEFT JOIN stored_chunks USING (chunk_hash)
    GROUP BY file_path)"""

STORE_FIRST_UPLOAD = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE}
SELECT (SELECT count(*) FROM objects) AS n_files,
       {total("n")} AS logical_chunks, count(*) AS unique_chunks,
       {total("n * chunk_size")} AS logical_bytes, {total("chunk_size")} AS unique_bytes,
       {DEDUP_RATIO_SQL} AS dedup_ratio
FROM (SELECT chunk_hash, chunk_size, count(*) AS n FROM pieces GROUP BY ALL)"""

STORE_INCREMENTAL_UPLOAD = f"""
WITH RECURSIVE {_AFTER_UPLOAD_CTE}
SELECT chunk_hash, coalesce(s.chunk_size, p.chunk_size) AS chunk_size, count(*) AS ref_count,
       s.chunk_size IS NULL AS is_new
FROM (SELECT unnest(recipe) AS chunk_hash FROM final)
LEFT JOIN stored_chunks s USING (chunk_hash)
LEFT JOIN (SELECT DISTINCT chunk_hash, chunk_size FROM pieces) p USING (chunk_hash)
WHERE coalesce(s.chunk_size, p.chunk_size) IS NOT NULL GROUP BY 1, 2, 4"""

STORE_UPLOAD_PLAN = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE},
unseen AS (
    SELECT chunk_hash, chunk_size, min(k) AS k
    FROM pieces ANTI JOIN stored_chunks USING (chunk_hash) GROUP BY 1, 2)
SELECT k AS file_path, len(recipe) AS n_chunks, n_bytes, count(chunk_hash) AS new_chunks,
       {total("chunk_size")} AS new_bytes
FROM recipes LEFT JOIN unseen USING (k) GROUP BY 1, 2, 3"""

STORE_UPLOAD_RESTART = f"""
WITH RECURSIVE {_AFTER_UPLOAD_CTE}
SELECT file_path, state, len(recipe) AS n_chunks, {recipe_checksum_sql("recipe")} AS recipe_md5
FROM final"""

STORE_ROUNDTRIP = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE}
SELECT k AS file_path, len(recipe) AS n_chunks, n_bytes, md5(content) AS content_md5
FROM objects JOIN recipes USING (k)"""

STORE_DOWNLOAD = f"""
WITH {_RESTORED_FILES_CTE}
SELECT DISTINCT request_id,
       CASE WHEN file_path IS NULL OR local_name IS NULL THEN 'invalid'
            WHEN content IS NULL THEN 'not_found'
            WHEN NOT is_complete THEN 'damaged' ELSE 'ok' END AS status,
       if(status = 'ok', octet_length(content), NULL) AS n_bytes,
       if(status = 'ok', md5(content), NULL) AS content_md5
FROM store_requests LEFT JOIN rebuilt USING (file_path) WHERE verb = 'download'"""

STORE_DOWNLOAD_PARTS = f"""
WITH {_RESTORED_FILES_CTE},
placed AS (
    SELECT file_path, seq, chunk_data, chunk_size + 64::BIGINT AS room,
           (sum(room) OVER (PARTITION BY file_path ORDER BY seq) - room) // 16384 AS part
    FROM rebuilt LEFT JOIN entries USING (file_path) LEFT JOIN stored_chunks USING (chunk_hash)
    WHERE is_complete
      AND file_path IN (SELECT file_path FROM store_requests WHERE verb = 'download'))
SELECT file_path, coalesce(min(seq) - 1, 0) AS seq, count(seq) AS n_chunks,
       {total("octet_length(chunk_data)")} AS n_bytes,
       md5(unhex(coalesce(string_agg(hex(chunk_data), '' ORDER BY placed.seq), ''))) AS part_md5
FROM placed GROUP BY file_path, part"""

STORE_DELETE = f"""
WITH {REFERENCES_CTE}
SELECT chunk_hash, chunk_size, count(verb) AS refs_removed, count(*) - count(verb) AS refs_left,
       refs_left = 0 AS freed
FROM refs LEFT JOIN (SELECT DISTINCT file_path, verb FROM store_requests WHERE verb = 'delete')
     USING (file_path)
GROUP BY chunk_hash, chunk_size HAVING refs_removed > 0"""

_DELETED_PATHS = "(SELECT file_path FROM store_requests WHERE verb = 'delete')"

STORE_DELETE_SURVIVORS = f"""
WITH {_RESTORED_FILES_CTE}
SELECT file_path, n_entries AS n_chunks, octet_length(content) AS n_bytes,
       md5(content) AS content_md5
FROM rebuilt ANTI JOIN {_DELETED_PATHS} USING (file_path) WHERE is_complete"""

STORE_DEFERRED_RECLAIM = f"""
WITH {REFERENCES_CTE}
SELECT chunk_hash, chunk_size,
       if(chunk_hash IN (SELECT chunk_hash FROM refs), 'deleted', 'orphaned') AS cause
FROM stored_chunks
ANTI JOIN (FROM refs ANTI JOIN {_DELETED_PATHS} USING (file_path)) USING (chunk_hash)"""

STORE_RETENTION_EXPIRY = f"""
WITH {REFERENCES_CTE},
aged AS (
    SELECT file_path, tenant_id,
           coalesce(epoch_us(stored_at) + retention_days::HUGEINT * 86400000000
                    < epoch_us(TIMESTAMP '2024-04-01'), false) AS expired
    FROM stored_files LEFT JOIN store_tenants USING (tenant_id)),
leaving AS (
    SELECT refs.tenant_id AS owner, chunk_hash, chunk_size, count(*) AS n,
           chunk_hash NOT IN (
               SELECT chunk_hash FROM refs JOIN aged USING (file_path) WHERE NOT expired) AS freed
    FROM refs JOIN aged USING (file_path) WHERE expired GROUP BY 1, 2, 3)
SELECT tenant_id, n_kept, n_expired, {total("n * chunk_size")} AS expired_bytes,
       {total("chunk_size", "freed")} AS freed_bytes
FROM (SELECT tenant_id, count(*) FILTER (NOT expired) AS n_kept,
             count(*) FILTER (expired) AS n_expired FROM aged GROUP BY 1)
LEFT JOIN leaving ON owner IS NOT DISTINCT FROM tenant_id GROUP BY ALL"""

STORE_SWEEP_ORPHANS = f"""
WITH {REFERENCES_CTE}
SELECT chunk_hash, chunk_size FROM stored_chunks EXCEPT SELECT chunk_hash, chunk_size FROM refs"""

STORE_DEFRAGMENT = f"""
SELECT chunk_hash, kept.chunk_size, if(is_new, chunk_hash, md5(chunk_data)) AS data_md5
FROM ({STORE_INCREMENTAL_UPLOAD}) kept LEFT JOIN stored_chunks USING (chunk_hash)"""

STORE_CHUNK_INDEX = f"""
WITH {REFERENCES_CTE}
SELECT chunk_hash, chunk_size, count(*) AS ref_count, count(DISTINCT file_path) AS n_files,
       (ref_count - 1) * chunk_size AS saved_bytes
FROM entries LEFT JOIN stored_chunks USING (chunk_hash) WHERE chunk_hash IS NOT NULL
GROUP BY chunk_hash, chunk_size"""

STORE_INTEGRITY_AUDIT = f"""
WITH {REFERENCES_CTE}
SELECT chunk_hash,
       CASE WHEN chunk_size IS NULL THEN 'missing' WHEN chunk_data IS NULL THEN 'no_data'
            WHEN octet_length(chunk_data) != chunk_size THEN 'wrong_size'
            WHEN md5(chunk_data) != chunk_hash THEN 'wrong_hash' END AS problem,
       count(file_path) AS ref_count, count(DISTINCT file_path) AS n_files
FROM (FROM entries WHERE chunk_hash IS NOT NULL) FULL JOIN stored_chunks USING (chunk_hash)
WHERE problem IS NOT NULL GROUP BY 1, 2"""

STORE_REPAIR = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE}, {REFERENCES_CTE}
SELECT file_path, count(DISTINCT e.chunk_hash) AS n_bad, count(DISTINCT p.chunk_hash) AS n_repaired,
       n_bad = n_repaired AS is_whole
FROM entries e LEFT JOIN stored_chunks s USING (chunk_hash)
LEFT JOIN (SELECT DISTINCT chunk_hash FROM pieces) p ON p.chunk_hash = e.chunk_hash
WHERE md5(chunk_data) IS DISTINCT FROM e.chunk_hash GROUP BY file_path"""

STORE_RECHUNK = f"""
WITH RECURSIVE {_RESTORED_FILES_CTE},
{chunked("SELECT file_path, content, 64, 1024, 4096 FROM rebuilt WHERE is_sound")}
SELECT file_path, is_sound AS migrated, n_entries AS old_chunks,
       coalesce(len(recipe), n_entries) AS new_chunks,
       if(is_sound, {recipe_checksum_sql("recipe")}, NULL) AS recipe_md5
FROM rebuilt LEFT JOIN recipes ON k = file_path"""

_STORED_MONTH = utc_trunc_sql("month", "stored_at")

STORE_MONTHLY_EXPORT = f"""
WITH {REFERENCES_CTE},
months AS (SELECT {_STORED_MONTH} AS month_start, count(*) AS n_files FROM stored_files GROUP BY 1),
used AS (SELECT {_STORED_MONTH} AS month_start, {total("chunk_size")} AS n_bytes FROM refs GROUP BY 1),
shipped AS (SELECT chunk_hash, chunk_size, min({_STORED_MONTH}) AS month_start FROM refs GROUP BY 1, 2)
SELECT month_start, n_files, coalesce(n_bytes, 0) AS logical_bytes,
       count(chunk_hash) AS shipped_chunks, {total("chunk_size")} AS shipped_bytes,
       (sum(shipped_bytes) OVER (ORDER BY month_start))::BIGINT AS replica_bytes
FROM months LEFT JOIN used USING (month_start) LEFT JOIN shipped USING (month_start)
GROUP BY 1, 2, 3"""

STORE_MERGE = f"""
WITH RECURSIVE {COMMANDS_CTE}, {UPLOAD_CHUNKS_CTE},
live AS (SELECT file_path, command_id AS k FROM uploads WHERE end_place IS NULL),
second AS (SELECT DISTINCT chunk_hash, chunk_size FROM live JOIN pieces USING (k)),
entries AS (
    SELECT chunk_hash FROM live JOIN pieces USING (k)
    UNION ALL SELECT unnest(recipe) FROM stored_files ANTI JOIN live USING (file_path))
SELECT chunk_hash, coalesce(b.chunk_size, a.chunk_size) AS chunk_size, count(*) AS ref_count,
       CASE WHEN b.chunk_size IS NULL THEN 'first' WHEN a.chunk_size IS NULL THEN 'second'
            ELSE 'both' END AS origin
FROM stored_chunks a FULL JOIN second b USING (chunk_hash) JOIN entries USING (chunk_hash)
GROUP BY chunk_hash, a.chunk_size, b.chunk_size"""

IMAGE_ROUNDTRIP = f"""
WITH RECURSIVE {IMAGE_CHUNKS_CTE},
blocks AS (
    SELECT image_id, block_no, octet_length(block_data) AS n_bytes, md5(block_data) AS content_md5,
           (sum(n_bytes) OVER (PARTITION BY image_id ORDER BY block_no) - n_bytes)::BIGINT AS start
    FROM (SELECT DISTINCT * FROM image_blocks))
SELECT image_id, block_no, start AS byte_offset, count(seq) AS n_chunks, n_bytes, content_md5
FROM blocks LEFT JOIN pieces
     ON k = image_id
        AND greatest(start, byte_offset) < least(start + n_bytes, byte_offset + chunk_size)
GROUP BY image_id, block_no, start, n_bytes, content_md5"""

IMAGE_BOUNDARY_BLOCKS = f"""
FROM ({IMAGE_ROUNDTRIP}) WHERE n_bytes > 0 WINDOW image AS (PARTITION BY image_id)
QUALIFY block_no IN (min(block_no) OVER image, max(block_no) OVER image)"""
