SELECT time_bucket(INTERVAL 1 HOUR, updated_at) AS hour_start, serial_number, id, numeration,
       updated_at
FROM coded_updates
QUALIFY row_number() OVER (
    PARTITION BY hour_start, serial_number ORDER BY updated_at DESC, id DESC
) = 1
