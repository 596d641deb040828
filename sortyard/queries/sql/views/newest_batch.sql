SELECT id AS batch, created_at AS t FROM job_queue WHERE id = (SELECT max(job_ref) FROM ingest_raw)
