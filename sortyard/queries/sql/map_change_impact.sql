WITH versions AS (
    SELECT job_ref AS map_job, lag(job_ref) OVER (ORDER BY job_ref) AS earlier_job
    FROM (SELECT DISTINCT job_ref FROM sort_map)
    QUALIFY earlier_job IS NOT NULL
), old_ports AS (
    SELECT v.map_job, numeration, port AS old_port
    FROM versions v JOIN version_ports p ON p.map_job = v.earlier_job
), new_ports AS (
    SELECT map_job, numeration, port AS new_port FROM versions JOIN version_ports USING (map_job)
), changes AS (
    SELECT map_job, numeration, old_port, new_port
    FROM old_ports FULL JOIN new_ports USING (map_job, numeration)
    WHERE old_port IS DISTINCT FROM new_port
)
SELECT *, (
    SELECT count(*) FROM batch_winners w
    WHERE w.numeration = c.numeration AND w.job_ref < c.map_job
      AND (w.next_job IS NULL OR w.next_job >= c.map_job)
) AS parcels
FROM changes c
