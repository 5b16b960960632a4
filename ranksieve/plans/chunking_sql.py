"""DuckDB reference SQL for the queries in ``chunking``."""

from ranksieve.plans.shared_sql import (
    IMAGE_CHUNKS_CTE,
    SOURCE_CHUNKS_CTE,
    chunked,
    total,
)

FILE_SCAN = """
SELECT file_path, octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM source_files WHERE content IS NOT NULL"""

CHUNK_ANCHORS = f"WITH RECURSIVE {SOURCE_CHUNKS_CTE} SELECT k AS file_path, p AS position FROM anchors"

FILE_CHUNKS = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE}
SELECT k AS file_path, seq, byte_offset, chunk_size, chunk_hash FROM pieces"""

FILE_RECIPES = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE}
SELECT k AS file_path, n_bytes, len(recipe) AS n_chunks, len(list_distinct(recipe)) AS n_distinct,
       coalesce(array_to_string(recipe, ','), '') AS recipe
FROM recipes"""

CHUNK_CLASSIFY = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE}
SELECT k AS file_path, seq, chunk_hash,
       CASE WHEN chunk_hash IN (SELECT chunk_hash FROM stored_chunks) THEN 'stored'
            WHEN row_number() OVER (PARTITION BY chunk_hash ORDER BY k, seq) = 1 THEN 'new'
            ELSE 'repeat' END AS verdict
FROM pieces"""

FILE_VERSION_DELTA = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE}
SELECT file_path, len(list_intersect(r.recipe, s.recipe)) AS n_kept,
       len(list_distinct(r.recipe)) - n_kept AS n_added,
       len(list_distinct(s.recipe)) - n_kept AS n_dropped,
       (SELECT {total("chunk_size")} FROM (SELECT DISTINCT k, chunk_hash, chunk_size FROM pieces) p
        WHERE p.k = file_path AND NOT list_contains(s.recipe, chunk_hash)) AS added_bytes
FROM recipes r JOIN stored_files s ON file_path = k"""

CHUNK_SIZE_HISTOGRAM = f"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE}
SELECT CASE WHEN is_last THEN 'end' WHEN p IS NULL THEN 'forced' ELSE 'anchor' END AS cut_reason,
       pow(2, floor(log2(chunk_size)))::INT AS size_class, count(*) AS n_chunks,
       {total("chunk_size")} AS n_bytes, count(DISTINCT chunk_hash) AS n_distinct
FROM pieces LEFT JOIN anchors ON anchors.k = pieces.k AND p = byte_offset + chunk_size
GROUP BY 1, 2"""

_OBJECTS_PER_SETTING = """
    SELECT {'setting': s, 'path': file_path}, content, s[1], s[2], s[3]
    FROM (SELECT *, unnest((FROM settings)) AS s FROM source_files)"""

DEDUP_PARAMETER_SWEEP = f"""
WITH RECURSIVE
settings AS (SELECT [[16, 64, 256], [16, 512, 1024], [64, 1024, 4096], [1024, 4096, 16384]]),
{chunked(_OBJECTS_PER_SETTING)},
counted AS (SELECT k.setting AS s, chunk_hash, chunk_size, count(*) AS n FROM pieces GROUP BY ALL)
SELECT s[1] AS min_size, s[2] AS modulus, s[3] AS max_size,
       {total("n")} AS logical_chunks, count(n) AS unique_chunks,
       {total("n * chunk_size")} AS logical_bytes, {total("chunk_size")} AS unique_bytes,
       logical_bytes / nullif(unique_bytes + 16 * logical_chunks, 0) AS net_ratio
FROM (SELECT unnest((FROM settings)) AS s) LEFT JOIN counted USING (s) GROUP BY s"""

DEDUP_METHOD_COMPARISON = rf"""
WITH RECURSIVE {SOURCE_CHUNKS_CTE},
typed AS (SELECT *, regexp_extract(k, '\.([^./]*)\z', 1) AS extension FROM objects),
parts(extension, method, data) AS (
    SELECT extension, 1, content FROM typed
    UNION
    SELECT extension, 2, content[i + 1:i + 512]
    FROM (SELECT *, unnest(range(0, n, 512)) AS i FROM typed)
    UNION
    SELECT extension, 3, content[byte_offset + 1:byte_offset + chunk_size]
    FROM typed JOIN pieces USING (k))
SELECT extension, n_files, logical_bytes,
       {total("octet_length(data)", "method = 1")} AS whole_file_bytes,
       {total("octet_length(data)", "method = 2")} AS fixed_block_bytes,
       {total("octet_length(data)", "method = 3")} AS chunked_bytes
FROM (SELECT extension, count(*) AS n_files, {total("n")} AS logical_bytes FROM typed GROUP BY 1)
JOIN parts USING (extension) GROUP BY ALL"""

DOCUMENT_CHUNK_DEDUP = f"""
WITH RECURSIVE {chunked("SELECT doc_id, encode(text), 16, 512, 1024 FROM documents")},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY chunk_hash ORDER BY k, seq) = 1 AS is_new FROM pieces)
SELECT k AS doc_id, count(seq) AS n_chunks, n AS n_bytes, count(*) FILTER (is_new) AS new_chunks,
       {total("chunk_size", "is_new")} AS new_bytes
FROM objects LEFT JOIN marked USING (k) GROUP BY k, n"""

IMAGE_CHUNKS = f"""
WITH RECURSIVE {IMAGE_CHUNKS_CTE}
SELECT k AS image_id, seq::BIGINT AS seq, byte_offset, chunk_size, chunk_hash FROM pieces"""

IMAGE_DEDUP_SAVINGS = f"""
WITH RECURSIVE {IMAGE_CHUNKS_CTE},
held AS (
    SELECT k, chunk_size, count(*) OVER (PARTITION BY chunk_hash) AS n_images
    FROM pieces GROUP BY k, chunk_hash, chunk_size)
SELECT k AS image_id, n AS n_bytes, {total("chunk_size")} AS distinct_bytes,
       {total("chunk_size", "n_images = 1")} AS exclusive_bytes
FROM objects LEFT JOIN held USING (k) GROUP BY k, n"""
