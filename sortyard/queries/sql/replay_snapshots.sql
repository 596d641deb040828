SELECT serial_number, min(batch) AS from_job, max(batch) AS to_job, job_ref AS source_job,
       numeration, updated_at
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY serial_number ORDER BY place) AS run
    FROM parcels_at_batches WHERE phase IN ('in_batch', 'carried')
)
GROUP BY serial_number, job_ref, numeration, updated_at, run
