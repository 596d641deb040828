SELECT * FROM coded_updates
QUALIFY row_number() OVER (
    PARTITION BY serial_number ORDER BY job_ref DESC, updated_at DESC, id DESC
) = 1
