SELECT u.serial_number, job_ref, logistics_point_id, updated_at,
       ((epoch_us(t) - epoch_us(updated_at)) // 86400000000)::INT AS idle_days
FROM last_updates u
JOIN newest_batch ON job_ref <> batch AND updated_at < t - INTERVAL 504 HOUR
ANTI JOIN scan_log s ON s.serial_number = u.serial_number AND s.created_at <= t
