WITH pending AS (
    SELECT * FROM last_updates WHERE job_ref > ALL (SELECT job_ref FROM ingest_acc)
), known AS (
    SELECT serial_number, job_ref AS source_job, numeration, updated_at FROM pending
    UNION ALL
    SELECT serial_number, job_ref, numeration, updated_at
    FROM last_stored ANTI JOIN pending USING (serial_number)
)
SELECT k.*, source_job = batch OR (
    updated_at >= t - INTERVAL 504 HOUR
    AND NOT EXISTS (
        SELECT 1 FROM scan_log s
        WHERE s.serial_number = k.serial_number AND s.created_at BETWEEN t - INTERVAL 168 HOUR AND t
    )
) AS is_active
FROM known k JOIN newest_batch ON EXISTS (SELECT 1 FROM pending)
