SELECT request_id, barcode,
       CASE WHEN is_stale THEN 'stale' WHEN p.port IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN NOT is_stale THEN p.port END AS port
FROM lookups
LEFT JOIN last_updates ON barcode = serial_number
LEFT JOIN newest_ports p USING (numeration)
