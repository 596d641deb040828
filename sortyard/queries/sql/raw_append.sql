SELECT * EXCLUDE (can_load) FROM load_rows
WHERE can_load AND job_ref IN (SELECT id FROM job_queue WHERE job_type = 'ingest')
