WITH derivations AS (
    SELECT derivation, (SELECT max(job_ref) FROM sort_map WHERE job_ref <= derivation) AS map_job
    FROM (SELECT job_ref AS derivation FROM ingest_acc UNION SELECT job_ref FROM sort_map)
), known AS (
    SELECT * FROM derivations JOIN ingest_acc ON job_ref <= derivation
    QUALIFY row_number() OVER (
        PARTITION BY derivation, serial_number ORDER BY job_ref DESC, id DESC
    ) = 1
)
SELECT serial_number, derivation, map_job, port
FROM known JOIN version_ports USING (map_job, numeration)
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY derivation DESC) = 1
