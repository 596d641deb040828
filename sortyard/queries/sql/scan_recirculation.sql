WITH marked AS (
    SELECT *, coalesce(created_at - INTERVAL 15 MINUTE > lag(created_at) OVER (
        PARTITION BY serial_number ORDER BY created_at, id
    ), true) AS begins
    FROM scan_log
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY serial_number ORDER BY created_at, id) AS burst
    FROM marked
)
SELECT serial_number, min(created_at) AS first_scan, max(created_at) AS last_scan,
       count(*) AS scans, count(DISTINCT port) AS distinct_ports,
       last(port ORDER BY created_at, id) AS last_port
FROM numbered
GROUP BY serial_number, burst
HAVING count(*) > 1
