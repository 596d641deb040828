SELECT id AS batch, row_number() OVER (ORDER BY id) AS place,
       max(created_at) OVER (ORDER BY id) AS t
FROM job_queue WHERE id IN (SELECT job_ref FROM ingest_raw)
