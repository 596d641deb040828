SELECT p.serial_number, p.updated_at, count(s.id) AS recent_scans, max(s.created_at) AS last_scan,
       p.updated_at < '2024-09-01 00:00:00Z' AS is_aged,
       recent_scans = 0 AND NOT is_aged AS is_kept
FROM last_stored p
LEFT JOIN scan_log s ON s.serial_number = p.serial_number
    AND s.created_at BETWEEN '2024-09-15 00:00:00Z' AND '2024-09-22 00:00:00Z'
GROUP BY p.serial_number, p.updated_at
