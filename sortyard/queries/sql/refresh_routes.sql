WITH derived AS (
    SELECT serial_number, port FROM last_inserted JOIN newest_ports USING (numeration)
    WHERE (SELECT max(job_ref) FROM ingest_acc) > ALL (
              SELECT job_ref FROM ingest_acc WHERE id IN (SELECT acc_ref FROM derived_cache))
       OR (SELECT max(job_ref) FROM sort_map) > ALL (
              SELECT job_ref FROM sort_map WHERE id IN (SELECT sortmap_ref FROM derived_cache))
)
SELECT serial_number, o.port AS old_port, coalesce(n.port, o.port) AS port,
       CASE WHEN o.port IS NULL THEN 'added'
            WHEN n.port IS NULL THEN 'kept'
            WHEN o.port = n.port THEN 'same'
            ELSE 'moved' END AS outcome
FROM last_logged o FULL JOIN derived n USING (serial_number)
