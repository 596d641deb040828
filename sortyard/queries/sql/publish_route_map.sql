WITH ports AS (
    SELECT * FROM version_ports
    UNION ALL
    SELECT job_ref, numeration, arg_max(port, pos) FROM pending_entries WHERE is_accepted
    GROUP BY ALL
)
SELECT serial_number, numeration, map_job, port
FROM last_updates JOIN ports USING (numeration)
WHERE map_job = (SELECT max(map_job) FROM ports)
