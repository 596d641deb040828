WITH seen AS (
    SELECT *, (
        SELECT arg_max(numeration, (job_ref, updated_at, id)) FROM coded_updates
        WHERE serial_number = barcode AND created_at <= requested_at
    ) AS numeration,
    (SELECT max(job_ref) FROM sort_map WHERE created_at <= requested_at) AS map_job
    FROM (SELECT DISTINCT * FROM lookup_requests)
), routed AS (
    SELECT *, (
        SELECT arg_max(port, id) FROM sort_map m
        WHERE m.job_ref = map_job AND m.numeration = seen.numeration AND created_at <= requested_at
    ) AS port
    FROM seen
)
SELECT request_id,
       CASE WHEN barcode IS NULL OR requested_at IS NULL THEN 'invalid'
            WHEN barcode NOT IN (SELECT serial_number FROM ingest_raw) THEN 'unknown'
            WHEN numeration IS NULL THEN 'too_early'
            WHEN port IS NULL THEN 'unmapped'
            ELSE 'ok' END AS status,
       numeration, port
FROM routed
