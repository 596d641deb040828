SELECT (SELECT coalesce(max(id), 0) + 1 FROM job_queue) AS job_ref,
       row_number() OVER (ORDER BY record_id) AS seq,
       serial_number, logistics_point_id, logistics_point_name, updated_at
FROM timed_records
WHERE updated_at BETWEEN '2024-10-30 13:00:00Z' AND '2024-10-30 14:00:00Z'
QUALIFY NOT bool_or(is_broken) OVER ()
