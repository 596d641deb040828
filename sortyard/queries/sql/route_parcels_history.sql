WITH derivations AS (
    SELECT derivation, (SELECT max(job_ref) FROM sort_map WHERE job_ref <= derivation) AS map_job
    FROM (SELECT job_ref AS derivation FROM ingest_raw UNION SELECT job_ref FROM sort_map)
)
SELECT serial_number, max(d.derivation) AS derivation, max(map_job) AS map_job,
       arg_max(port, d.derivation) AS port,
       max(d.derivation) < (SELECT max(derivation) FROM derivations) AS is_leftover
FROM batch_winners w
JOIN derivations d
    ON d.derivation >= w.job_ref AND d.derivation < coalesce(w.next_job, 9223372036854775807)
JOIN version_ports USING (map_job, numeration)
GROUP BY serial_number
