WITH placed AS (
    SELECT *, dense_rank() OVER (ORDER BY job_ref) AS place FROM ingest_acc
    QUALIFY row_number() OVER (PARTITION BY job_ref, serial_number ORDER BY id DESC) = 1
)
SELECT serial_number, min(job_ref) AS from_job, max(job_ref) AS to_job, count(*) AS snapshots,
       numeration, updated_at
FROM (
    SELECT *, place - row_number() OVER (
        PARTITION BY serial_number, numeration, updated_at ORDER BY place
    ) AS run
    FROM placed
)
GROUP BY serial_number, numeration, updated_at, run
