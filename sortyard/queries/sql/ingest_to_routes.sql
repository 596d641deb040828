WITH known AS (
    SELECT serial_number, job_ref, updated_at, left(logistics_point_name, 3) AS numeration
    FROM (SELECT * FROM ingest_raw UNION ALL BY NAME SELECT * FROM landed_elements)
    QUALIFY row_number() OVER (
        PARTITION BY serial_number
        ORDER BY job_ref DESC, updated_at DESC, fetch_id DESC NULLS LAST, pos DESC, id DESC
    ) = 1
)
SELECT * FROM known JOIN newest_ports USING (numeration)
