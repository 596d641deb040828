SELECT window_start, port, count(*) AS scans, count(DISTINCT serial_number) AS parcels
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM scan_log
)
GROUP BY ALL
