SELECT record_id, r.serial_number, r.updated_at,
       CASE WHEN is_broken OR r.updated_at IS NULL THEN 'invalid'
            WHEN count(w.job_ref) = 0 THEN 'never_queued'
            WHEN NOT bool_or(w.job_ref IN (
                SELECT job_ref FROM ingest_raw UNION SELECT job_ref FROM ingest_acc
            )) THEN 'never_loaded'
            ELSE 'missed' END AS cause
FROM timed_records r
ANTI JOIN ingest_raw u ON u.serial_number = r.serial_number
    AND u.logistics_point_id = r.logistics_point_id
    AND u.logistics_point_name = r.logistics_point_name
    AND time_bucket(INTERVAL 1 MILLISECOND, u.updated_at) = r.updated_at
LEFT JOIN job_windows w ON r.updated_at BETWEEN date_from AND date_to
GROUP BY record_id, r.serial_number, r.updated_at, is_broken
