SELECT *, lead(job_ref) OVER (PARTITION BY serial_number ORDER BY job_ref) AS next_job
FROM (
    SELECT * FROM coded_updates
    QUALIFY row_number() OVER (
        PARTITION BY serial_number, job_ref ORDER BY updated_at DESC, id DESC
    ) = 1
)
