SELECT p.*,
       CASE WHEN p.job_ref = p.batch THEN 'in_batch'
            WHEN p.updated_at < p.t - INTERVAL 504 HOUR THEN 'aged'
            WHEN s.created_at >= p.t - INTERVAL 168 HOUR THEN 'suppressed'
            ELSE 'carried' END AS phase
FROM (
    SELECT c.*, w.serial_number, w.job_ref, w.numeration, w.updated_at
    FROM batch_winners w
    JOIN calendar c ON c.batch >= w.job_ref AND c.batch < coalesce(w.next_job, 9223372036854775807)
) p
ASOF LEFT JOIN scan_log s ON s.serial_number = p.serial_number AND s.created_at <= p.t
