SELECT id AS job_id, row_number() OVER (ORDER BY id) AS backlog_rank, job_type, payload,
       (SELECT count(*) FROM ingest_raw WHERE job_ref = j.id) AS raw_rows
FROM job_queue j
WHERE (job_type = 'ingest' AND id NOT IN (SELECT job_ref FROM ingest_acc))
   OR (job_type = 'sort_map' AND id NOT IN (SELECT job_ref FROM sort_map))
