WITH timed AS (
    SELECT *, timezone('UTC', created_at)::DATE AS scan_date,
           hour(timezone('UTC', created_at))::INT AS hour
    FROM scan_log
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY scan_date, port, hour) AS hour_scans,
           count(*) OVER (PARTITION BY scan_date) AS day_scans
    FROM timed
)
SELECT scan_date, port, count(*) AS scans, count(DISTINCT serial_number) AS parcels,
       first(hour ORDER BY hour_scans DESC, hour) AS peak_hour, max(hour_scans) AS peak_scans,
       count(*) / max(day_scans) AS day_share
FROM counted
GROUP BY ALL
