WITH pieces(job_ref, date_from, date_to) AS (
    VALUES (2, TIMESTAMPTZ '2024-10-30 12:30:00Z', TIMESTAMPTZ '2024-10-30 13:00:00Z'),
           (3, TIMESTAMPTZ '2024-10-30 13:00:00Z', TIMESTAMPTZ '2024-10-30 14:00:00Z'),
           (4, TIMESTAMPTZ '2024-10-30 14:00:00Z', TIMESTAMPTZ '2024-10-30 14:30:00Z')
), landed AS (
    SELECT * FROM pieces JOIN timed_records ON updated_at BETWEEN date_from AND date_to
    QUALIFY NOT bool_or(is_broken) OVER (PARTITION BY job_ref)
), known AS (
    SELECT serial_number, job_ref::BIGINT AS job_ref, left(logistics_point_name, 3) AS numeration
    FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY serial_number ORDER BY job_ref DESC, updated_at DESC, record_id DESC
    ) = 1
)
SELECT * FROM known JOIN newest_ports USING (numeration)
