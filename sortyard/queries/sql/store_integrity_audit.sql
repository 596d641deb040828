SELECT 'raw_job' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (job_ref NOT IN (SELECT id FROM job_queue WHERE job_type = 'ingest'))
           AS violations
FROM ingest_raw
UNION ALL
SELECT 'state_job', count(*),
       count(*) FILTER (job_ref NOT IN (SELECT id FROM job_queue WHERE job_type = 'ingest'))
FROM ingest_acc
UNION ALL
SELECT 'map_job', count(*),
       count(*) FILTER (job_ref NOT IN (SELECT id FROM job_queue WHERE job_type = 'sort_map'))
FROM sort_map
UNION ALL
SELECT 'route_state', count(*), count(*) - count(a.id)
FROM derived_cache r LEFT JOIN ingest_acc a ON a.id = acc_ref AND a.serial_number = r.serial_number
UNION ALL
SELECT 'route_entry', count(*), count(*) - count(m.id)
FROM derived_cache r LEFT JOIN sort_map m ON m.id = sortmap_ref AND m.port = r.port
UNION ALL
SELECT 'state_repeat', count(*), count(*) - count(DISTINCT (job_ref, serial_number)) FROM ingest_acc
UNION ALL
SELECT 'map_repeat', count(*), count(*) - count(DISTINCT (job_ref, numeration)) FROM sort_map
UNION ALL
SELECT 'code_length', count(*), count(*) FILTER (length(numeration) <> 3) FROM ingest_acc
UNION ALL
SELECT 'raw_order', count(*), count(*) FILTER (is_late) FROM ordered_updates
