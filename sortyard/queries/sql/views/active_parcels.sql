SELECT u.*
FROM last_updates u JOIN newest_batch b ON true
WHERE u.job_ref = b.batch OR (
    u.updated_at >= b.t - INTERVAL 504 HOUR
    AND NOT EXISTS (
        SELECT 1 FROM scan_log s
        WHERE s.serial_number = u.serial_number
          AND s.created_at BETWEEN b.t - INTERVAL 168 HOUR AND b.t
    )
)
