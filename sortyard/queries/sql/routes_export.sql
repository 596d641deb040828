SELECT as_of, serial_number, port
FROM (
    VALUES (TIMESTAMPTZ '2024-10-24 12:30:00Z'), (TIMESTAMPTZ '2024-10-24 14:30:00Z')
) AS times(as_of)
JOIN last_logged ON true
WHERE EXISTS (
    SELECT 1 FROM refreshes WHERE received_at BETWEEN as_of - INTERVAL 80 MINUTE AND as_of
)
