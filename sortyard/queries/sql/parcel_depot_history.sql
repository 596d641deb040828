WITH marked AS (
    SELECT *, logistics_point_id IS DISTINCT FROM lag(logistics_point_id) OVER (
        PARTITION BY serial_number ORDER BY updated_at, id
    ) AS arrives
    FROM ingest_raw
), numbered AS (
    SELECT *, sum(arrives::INT) OVER (PARTITION BY serial_number ORDER BY updated_at, id)::BIGINT
                  AS stay_no
    FROM marked
)
SELECT serial_number, stay_no, logistics_point_id, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY serial_number ORDER BY stay_no) AS valid_to,
       count(*) AS update_count
FROM numbered
GROUP BY serial_number, stay_no, logistics_point_id
