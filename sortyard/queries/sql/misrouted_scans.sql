WITH seen AS (
    SELECT *, (
        SELECT arg_max(numeration, (job_ref, updated_at, id)) FROM coded_updates
        WHERE serial_number = s.serial_number AND created_at <= s.created_at
    ) AS numeration,
    (SELECT max(job_ref) FROM sort_map WHERE created_at <= s.created_at) AS map_job
    FROM scan_log s
)
SELECT s.id AS scan_id, s.serial_number, s.numeration, s.port AS scanned_port,
       arg_max(m.port, m.id) AS expected_port
FROM seen s
LEFT JOIN sort_map m
    ON m.job_ref = s.map_job AND m.numeration = s.numeration AND m.created_at <= s.created_at
WHERE s.numeration IS NOT NULL
GROUP BY s.id, s.serial_number, s.numeration, s.port
HAVING count(*) FILTER (m.port = s.port) = 0
