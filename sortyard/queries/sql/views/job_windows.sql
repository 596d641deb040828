SELECT id AS job_ref, payload,
       iso_time(payload ->> '$.dateFrom') AS date_from, iso_time(payload ->> '$.dateTo') AS date_to
FROM job_queue WHERE job_type = 'ingest'
