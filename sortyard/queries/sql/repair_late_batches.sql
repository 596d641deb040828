WITH in_order AS (
    SELECT * FROM ordered_updates WHERE NOT is_late
    QUALIFY row_number() OVER (
        PARTITION BY serial_number ORDER BY job_ref DESC, updated_at DESC, id DESC
    ) = 1
)
SELECT serial_number, u.job_ref, u.updated_at, u.numeration, o.job_ref AS old_job_ref,
       o.updated_at AS old_updated_at, o.numeration AS old_numeration
FROM last_updates u LEFT JOIN in_order o USING (serial_number)
WHERE u.id IN (SELECT id FROM ordered_updates WHERE is_late)
