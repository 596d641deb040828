WITH served AS (
    SELECT * FROM derived_cache QUALIFY id = max(id) OVER (PARTITION BY serial_number)
), needed AS (
    SELECT 'job_queue' AS table_name, id, false AS is_named FROM job_queue
    UNION ALL
    SELECT 'ingest_raw', first(id ORDER BY job_ref DESC, updated_at DESC, id DESC), false
    FROM ingest_raw GROUP BY serial_number
    UNION ALL SELECT 'derived_cache', id, false FROM served
    UNION ALL
    SELECT 'ingest_acc', unnest([max(id), first(id ORDER BY job_ref DESC, id DESC)]), false
    FROM ingest_acc GROUP BY serial_number
    UNION ALL
    SELECT 'sort_map', id, false FROM sort_map WHERE job_ref = (SELECT max(job_ref) FROM sort_map)
    UNION ALL
    SELECT 'scan_log', id, false FROM scan_log
    WHERE created_at >= ALL (SELECT created_at - INTERVAL 168 HOUR FROM job_queue
                             WHERE id = (SELECT max(job_ref) FROM ingest_raw))
    UNION ALL SELECT 'ingest_acc', acc_ref, true FROM served
    UNION ALL SELECT 'sort_map', sortmap_ref, true FROM served
)
SELECT table_name, id AS row_id, bool_and(is_named) AS only_referenced FROM needed GROUP BY ALL
