SELECT serial_number, job_ref, numeration, updated_at,
       serial_number IN (
           SELECT serial_number FROM ingest_acc
           WHERE job_ref = (SELECT max(job_ref) FROM ingest_acc)
       ) AS in_newest
FROM ingest_acc
WHERE job_ref < (SELECT max(job_ref) FROM ingest_acc)
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY job_ref DESC, id DESC) = 1
