WITH next_batch AS (
    SELECT id AS batch, created_at AS t FROM job_queue
    WHERE id = (
        SELECT min(job_ref) FROM ingest_raw WHERE job_ref > ALL (SELECT job_ref FROM ingest_acc)
    )
), arrived AS (
    SELECT * FROM batch_winners JOIN next_batch ON job_ref = batch
)
SELECT job_ref, serial_number, numeration, updated_at, 'new' AS origin FROM arrived
UNION ALL
SELECT batch, p.serial_number, numeration, updated_at, 'carried'
FROM last_stored p
JOIN next_batch ON updated_at >= t - INTERVAL 504 HOUR
ANTI JOIN arrived USING (serial_number)
ANTI JOIN scan_log s
    ON s.serial_number = p.serial_number AND s.created_at BETWEEN t - INTERVAL 168 HOUR AND t
