SELECT min(id) AS first_id, serial_number, updated_at, count(*) AS copies,
       count(DISTINCT job_ref) AS batches, min(job_ref) AS first_job, max(job_ref) AS last_job
FROM ingest_raw
GROUP BY serial_number, logistics_point_id, logistics_point_name, updated_at
HAVING count(*) > 1
