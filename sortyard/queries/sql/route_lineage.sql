SELECT r.serial_number, r.port, a.job_ref AS state_job, a.numeration, m.job_ref AS map_job,
       c.numeration AS current_numeration,
       NOT EXISTS (
           SELECT 1 FROM newest_entries e WHERE e.numeration = c.numeration AND e.port = r.port
       ) AS is_outdated
FROM last_logged r
LEFT JOIN ingest_acc a ON a.id = r.acc_ref
LEFT JOIN sort_map m ON m.id = r.sortmap_ref
LEFT JOIN last_inserted c ON c.serial_number = r.serial_number
