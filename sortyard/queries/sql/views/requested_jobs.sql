WITH backfills AS (
    SELECT request_id, requested_at,
           requested_at - to_hours(24 * greatest(offset_days, 0)) AS until,
           until - to_hours(24 * backfill_days) AS since
    FROM timed_requests WHERE endpoint = 'preload' AND backfill_days > 0
), pieces AS (
    SELECT request_id, requested_at, greatest(since, hour) AS date_from,
           least(until, hour + INTERVAL 1 HOUR) AS date_to,
           CASE WHEN since > hour THEN 'leading'
                WHEN until < hour + INTERVAL 1 HOUR THEN 'trailing'
                ELSE 'normal' END AS window_type
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 1 HOUR, since), until, INTERVAL 1 HOUR)) AS hour
        FROM backfills
    )
    UNION ALL
    SELECT request_id, requested_at, starts_at, ends_at, NULL
    FROM timed_requests WHERE endpoint = 'ingest' AND requested_at IS NOT NULL
)
SELECT (SELECT coalesce(max(id), 0) FROM job_queue)
           + row_number() OVER (ORDER BY requested_at, request_id, date_from) AS job_id,
       request_id, date_from, date_to, window_type
FROM pieces
