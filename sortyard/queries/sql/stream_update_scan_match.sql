SELECT u.id AS update_id, u.serial_number, s.id AS scan_id, s.port,
       (epoch_us(s.created_at) - epoch_us(u.updated_at)) // 1000 AS wait_ms
FROM ingest_raw u
LEFT JOIN scan_log s ON s.serial_number = u.serial_number
    AND s.created_at BETWEEN u.updated_at AND u.updated_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY s.created_at, s.id) = 1
