WITH held AS (
    SELECT *, min(job_ref) OVER (PARTITION BY serial_number) AS first_job FROM ingest_acc
    QUALIFY row_number() OVER (PARTITION BY job_ref, serial_number ORDER BY id DESC) = 1
), successors AS (
    SELECT job_ref, lead(job_ref) OVER (ORDER BY job_ref) AS next_job
    FROM (SELECT DISTINCT job_ref FROM ingest_acc)
), earlier AS (
    SELECT next_job AS job_ref, serial_number, numeration, updated_at
    FROM held JOIN successors USING (job_ref) WHERE next_job IS NOT NULL
)
SELECT job_ref, serial_number,
       CASE WHEN n.numeration IS NULL THEN 'removed'
            WHEN o.numeration IS NOT NULL THEN 'changed'
            WHEN n.first_job < job_ref THEN 'returned'
            ELSE 'added' END AS change_type,
       o.numeration AS old_numeration, o.updated_at AS old_updated_at,
       n.numeration AS new_numeration, n.updated_at AS new_updated_at
FROM earlier o FULL JOIN held n USING (job_ref, serial_number)
WHERE o.numeration IS DISTINCT FROM n.numeration OR o.updated_at IS DISTINCT FROM n.updated_at
