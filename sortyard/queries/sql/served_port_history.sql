WITH served AS (
    SELECT DISTINCT serial_number,
           arg_max(port, id) OVER (PARTITION BY serial_number ORDER BY created_at) AS port,
           created_at AS valid_from
    FROM derived_cache
), changes AS (
    SELECT * FROM served
    QUALIFY port IS DISTINCT FROM lag(port) OVER (PARTITION BY serial_number ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY serial_number ORDER BY valid_from) AS valid_to
FROM changes
