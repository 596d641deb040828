WITH pieces AS (
    SELECT (SELECT coalesce(max(id), 0) FROM job_queue) + row_number() OVER (ORDER BY hour)
               AS job_ref,
           greatest(hour, TIMESTAMPTZ '2024-09-29 14:30:00Z') AS date_from,
           least(hour + INTERVAL 1 HOUR, TIMESTAMPTZ '2024-10-29 14:30:00Z') AS date_to
    FROM range(
        TIMESTAMPTZ '2024-09-29 14:00:00Z', TIMESTAMPTZ '2024-10-29 14:30:00Z', INTERVAL 1 HOUR
    ) AS hours(hour)
), landed AS (
    SELECT * FROM pieces JOIN timed_records ON updated_at BETWEEN date_from AND date_to
    QUALIFY NOT bool_or(is_broken) OVER (PARTITION BY job_ref)
)
SELECT l.serial_number, l.job_ref, l.updated_at, left(l.logistics_point_name, 3) AS numeration,
       u.updated_at AS replaced_updated_at
FROM landed l LEFT JOIN last_updates u USING (serial_number)
QUALIFY row_number() OVER (
    PARTITION BY l.serial_number ORDER BY l.job_ref DESC, l.updated_at DESC, l.record_id DESC
) = 1
