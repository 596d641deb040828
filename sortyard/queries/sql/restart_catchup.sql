WITH missed AS (
    SELECT date_to AS since, TIMESTAMPTZ '2024-10-30 14:30:00Z' AS until
    FROM job_windows ORDER BY job_ref DESC LIMIT 1
), pieces AS (
    SELECT (SELECT max(id) FROM job_queue) + row_number() OVER (ORDER BY hour) AS job_id,
           greatest(since, hour) AS date_from, least(until, hour + INTERVAL 1 HOUR) AS date_to,
           CASE WHEN since > hour THEN 'leading'
                WHEN until < hour + INTERVAL 1 HOUR THEN 'trailing'
                ELSE 'normal' END AS window_type
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 1 HOUR, since), until, INTERVAL 1 HOUR)) AS hour
        FROM missed WHERE since < until
    )
)
SELECT job_id, date_from, date_to, window_type, count(record_id) AS rows_fetched,
       CASE WHEN rows_fetched = 0 THEN 'empty'
            WHEN bool_or(is_broken) THEN 'rejected'
            ELSE 'landed' END AS status,
       CASE WHEN status = 'landed' THEN rows_fetched ELSE 0 END AS rows_landed
FROM pieces LEFT JOIN timed_records ON updated_at BETWEEN date_from AND date_to
GROUP BY job_id, date_from, date_to, window_type
