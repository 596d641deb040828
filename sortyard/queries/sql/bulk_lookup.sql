SELECT request_id, barcode, requested_at,
       CASE WHEN is_stale THEN 'stale' WHEN r.port IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN NOT is_stale THEN r.port END AS port
FROM lookups LEFT JOIN last_logged r ON barcode = serial_number
