"""DuckDB reference SQL for the queries in ``usage``."""

from ranksieve.plans.shared_sql import (
    DEDUP_RATIO_SQL,
    REFERENCES_CTE,
    total,
    utc_trunc_sql,
)

STORE_REPORT = f"""
WITH {REFERENCES_CTE}
SELECT (SELECT count(*) FROM stored_files) AS n_files,
       {total("n")} AS logical_chunks, count(*) AS unique_chunks,
       {total("n * chunk_size")} AS logical_bytes, {total("chunk_size")} AS unique_bytes,
       {DEDUP_RATIO_SQL} AS dedup_ratio
FROM (SELECT chunk_hash, chunk_size, count(*) AS n FROM refs GROUP BY ALL)"""

STORE_FILE_EXCLUSIVE_BYTES = f"""
WITH {REFERENCES_CTE},
held AS (
    SELECT file_path, chunk_size, count(*) AS n, count(*) OVER (PARTITION BY chunk_hash) AS n_files
    FROM refs GROUP BY file_path, chunk_hash, chunk_size)
SELECT file_path, {total("n * chunk_size")} AS logical_bytes,
       {total("chunk_size")} AS distinct_bytes,
       {total("chunk_size", "n_files = 1")} AS exclusive_bytes
FROM stored_files LEFT JOIN held USING (file_path) GROUP BY file_path"""

STORE_FOLDER_USAGE = f"""
WITH {REFERENCES_CTE},
inside AS (
    SELECT file_path, left(file_path, i) AS folder
    FROM (SELECT file_path, unnest(range(length(file_path) + 1)) AS i FROM stored_files)
    WHERE i = 0 OR ends_with(folder, '/')),
held AS (
    SELECT folder, chunk_hash, chunk_size, count(*) AS n
    FROM inside JOIN refs USING (file_path) GROUP BY ALL)
SELECT folder, n_files, {total("n * chunk_size")} AS logical_bytes,
       {total("chunk_size")} AS unique_bytes
FROM (SELECT folder, count(*) AS n_files FROM inside GROUP BY folder)
LEFT JOIN held USING (folder) GROUP BY ALL"""

STORE_TENANT_CHARGEBACK = f"""
WITH {REFERENCES_CTE},
held AS (
    SELECT tenant_id AS owner, chunk_size, count(*) AS n,
           count(*) OVER same AS n_tenants, sum(n) OVER same AS n_all
    FROM refs GROUP BY tenant_id, chunk_hash, chunk_size WINDOW same AS (PARTITION BY chunk_hash))
SELECT tenant_id, tenant_name, n_files, {total("n * chunk_size")} AS logical_bytes,
       {total("chunk_size")} AS standalone_bytes,
       {total("chunk_size", "n_tenants = 1")} AS exclusive_bytes,
       coalesce(sum(n * chunk_size / n_all), 0) AS billed_bytes
FROM (SELECT tenant_id, count(*) AS n_files FROM stored_files GROUP BY tenant_id)
LEFT JOIN store_tenants USING (tenant_id) LEFT JOIN held ON owner IS NOT DISTINCT FROM tenant_id
GROUP BY ALL"""

STORE_TENANT_OVERLAP = f"""
WITH {REFERENCES_CTE},
held AS (SELECT DISTINCT tenant_id, chunk_hash, chunk_size FROM refs),
pairs AS (
    SELECT a.tenant_id AS tenant_a, b.tenant_id AS tenant_b, count(*) AS shared_chunks,
           {total("chunk_size")} AS shared_bytes
    FROM held a JOIN held b USING (chunk_hash, chunk_size) WHERE a.tenant_id < b.tenant_id
    GROUP BY ALL),
either AS (
    SELECT DISTINCT * EXCLUDE (tenant_id)
    FROM (SELECT *, unnest([tenant_a, tenant_b]) AS tenant_id FROM pairs)
    JOIN held USING (tenant_id))
SELECT tenant_a, tenant_b, shared_chunks, shared_bytes, {total("chunk_size")} AS combined_bytes
FROM either GROUP BY ALL"""

_DAY_INDEX = f"{utc_trunc_sql('day', 'stored_at')} - DATE '2024-01-01'"

STORE_GROWTH_FORECAST = f"""
WITH {REFERENCES_CTE},
calendar AS (
    SELECT tenant_id, unnest((SELECT range(min({_DAY_INDEX}), max({_DAY_INDEX}) + 1) FROM stored_files)) AS day
    FROM (SELECT DISTINCT tenant_id FROM stored_files WHERE tenant_id IS NOT NULL)),
arrivals AS (SELECT tenant_id, chunk_hash, chunk_size, min({_DAY_INDEX}) AS day FROM refs GROUP BY ALL),
sizes AS (
    SELECT tenant_id, day,
           sum({total("chunk_size")}) OVER (PARTITION BY tenant_id ORDER BY day) AS size
    FROM calendar LEFT JOIN arrivals USING (tenant_id, day) GROUP BY tenant_id, day)
SELECT tenant_id, arg_max(size::BIGINT, day) AS current_bytes,
       if(count(*) = 1, 0, regr_slope(size, day)) AS bytes_per_day,
       avg(size) + bytes_per_day * (max(day) + 90 - avg(day)) AS forecast_bytes
FROM sizes GROUP BY tenant_id"""

STORE_DUPLICATE_FILES = """
SELECT file_path, first(file_path) OVER (same ORDER BY stored_at, file_path) AS original_path,
       count(*) OVER same AS n_copies
FROM stored_files WHERE len(recipe) > 0 WINDOW same AS (PARTITION BY recipe) QUALIFY n_copies > 1"""

STORE_SIMILAR_FILES = """
WITH members AS (
    SELECT min(file_path) AS path, len(hashes) AS n, unnest(hashes) AS chunk_hash
    FROM (SELECT file_path, list_sort(list_distinct(recipe)) AS hashes FROM stored_files)
    GROUP BY hashes)
SELECT a.path AS path_a, b.path AS path_b, count(*) AS n_shared, a.n + b.n - n_shared AS n_union
FROM members a JOIN members b USING (chunk_hash) WHERE a.path < b.path
GROUP BY a.path, b.path, a.n, b.n HAVING 10 * n_shared >= 7 * n_union"""

STORE_SHARING_GROUPS = f"""
WITH RECURSIVE {REFERENCES_CTE},
held AS (SELECT DISTINCT file_path, chunk_hash, chunk_size FROM refs),
ties AS MATERIALIZED (
    SELECT DISTINCT x.file_path AS a, y.file_path AS b FROM held x JOIN held y USING (chunk_hash)),
joined(root, file_path) AS (
    SELECT file_path, file_path FROM stored_files
    UNION
    SELECT min(root), b FROM joined JOIN ties ON a = file_path WHERE b > root GROUP BY b),
members AS (SELECT file_path, min(root) AS group_path FROM joined GROUP BY file_path),
sizes AS (
    SELECT group_path, {total("chunk_size")} AS n_bytes FROM (
        SELECT DISTINCT group_path, chunk_hash, chunk_size FROM members JOIN held USING (file_path))
    GROUP BY group_path)
SELECT file_path, group_path, count(*) OVER (PARTITION BY group_path) AS group_files,
       coalesce(n_bytes, 0) AS group_bytes
FROM members LEFT JOIN sizes USING (group_path)"""
