SELECT job_ref, serial_number, id, logistics_point_id, numeration, updated_at, update_count
FROM batch_winners
JOIN (SELECT job_ref, serial_number, count(*) AS update_count FROM ingest_raw GROUP BY ALL)
    USING (job_ref, serial_number)
