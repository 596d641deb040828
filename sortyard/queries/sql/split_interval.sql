SELECT request_id, greatest(starts_at, hour) AS window_from,
       least(ends_at, hour + INTERVAL 1 HOUR) AS window_to,
       CASE WHEN starts_at > hour THEN 'leading'
            WHEN ends_at < hour + INTERVAL 1 HOUR THEN 'trailing'
            ELSE 'normal' END AS window_type
FROM (
    SELECT *, unnest(range(time_bucket(INTERVAL 1 HOUR, starts_at), ends_at, INTERVAL 1 HOUR))
                  AS hour
    FROM timed_requests WHERE starts_at < ends_at
)
