WITH stored(table_name, id, created_at, content) AS (
    SELECT 'job_queue', id, created_at, job_type || payload FROM job_queue
    UNION ALL
    SELECT 'ingest_raw', id, created_at, serial_number || logistics_point_name FROM ingest_raw
    UNION ALL
    SELECT 'ingest_acc', id, created_at, serial_number || numeration FROM ingest_acc
    UNION ALL
    SELECT 'sort_map', id, created_at, numeration FROM sort_map
    UNION ALL
    SELECT 'derived_cache', id, created_at, serial_number FROM derived_cache
    UNION ALL
    SELECT 'scan_log', id, created_at, serial_number FROM scan_log
)
SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       min(created_at) AS first_created, max(created_at) AS last_created,
       coalesce(sum(length(content)), 0)::BIGINT AS text_chars
FROM unnest(['job_queue', 'ingest_raw', 'ingest_acc', 'sort_map', 'derived_cache', 'scan_log'])
    AS names(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
