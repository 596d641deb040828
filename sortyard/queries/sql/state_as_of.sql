WITH in_force AS (
    SELECT as_of, max(id) AS snapshot_job, arg_max(created_at, id) AS t
    FROM generate_series(
        TIMESTAMPTZ '2024-10-01 12:00:00Z', TIMESTAMPTZ '2024-10-22 12:00:00Z', INTERVAL 168 HOUR
    ) AS times(as_of)
    JOIN job_queue ON created_at <= as_of
    WHERE id IN (SELECT job_ref FROM ingest_raw)
    GROUP BY as_of
), known AS (
    SELECT * FROM in_force JOIN coded_updates ON job_ref <= snapshot_job
    QUALIFY row_number() OVER (
        PARTITION BY as_of, serial_number ORDER BY job_ref DESC, updated_at DESC, id DESC
    ) = 1
)
SELECT as_of, serial_number, snapshot_job, numeration, updated_at
FROM known k
WHERE job_ref = snapshot_job OR (
    updated_at >= t - INTERVAL 504 HOUR
    AND NOT EXISTS (
        SELECT 1 FROM scan_log s
        WHERE s.serial_number = k.serial_number AND s.created_at BETWEEN t - INTERVAL 168 HOUR AND t
    )
)
