SELECT serial_number, updated_at, max(s.created_at) AS last_scan,
       last_scan + INTERVAL 168 HOUR AS returned_after,
       updated_at + INTERVAL 504 HOUR AS expires_after
FROM last_updates u
JOIN scan_log s USING (serial_number)
JOIN newest_batch ON job_ref <> batch AND s.created_at <= t AND updated_at >= t - INTERVAL 504 HOUR
GROUP BY serial_number, updated_at, t
HAVING updated_at <= last_scan AND last_scan < t - INTERVAL 168 HOUR
