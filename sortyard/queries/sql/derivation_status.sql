WITH results AS (
    SELECT 'ingest' AS job_type, job_ref, created_at FROM ingest_acc
    UNION
    SELECT 'sort_map', job_ref, created_at FROM sort_map
), routed AS (
    SELECT DISTINCT r.created_at, a.job_ref AS state_job, m.job_ref AS map_job
    FROM derived_cache r
    LEFT JOIN ingest_acc a ON a.id = r.acc_ref
    LEFT JOIN sort_map m ON m.id = r.sortmap_ref
), checks AS (
    SELECT j.id AS job_id,
           EXISTS (SELECT 1 FROM job_queue WHERE id < j.id AND job_type = 'ingest') AS has_ingest,
           (SELECT count(*) FROM job_queue WHERE id < j.id) - (
               SELECT count(DISTINCT e.id)
               FROM job_queue e JOIN results r ON r.job_ref = e.id AND r.job_type = e.job_type
               WHERE e.id < j.id AND r.created_at <= j.created_at
           ) AS pending_jobs,
           (SELECT coalesce(max(job_ref), 0) FROM results
            WHERE job_type = 'ingest' AND created_at <= j.created_at) AS state_job,
           (SELECT coalesce(max(job_ref), 0) FROM results
            WHERE job_type = 'sort_map' AND created_at <= j.created_at) AS map_job,
           (SELECT coalesce(max(state_job), 0) FROM routed
            WHERE created_at <= j.created_at) AS routed_state_job,
           (SELECT coalesce(max(map_job), 0) FROM routed
            WHERE created_at <= j.created_at) AS routed_map_job
    FROM job_queue j
)
SELECT *, CASE WHEN pending_jobs > 0 THEN 'pending'
               WHEN state_job > routed_state_job OR map_job > routed_map_job THEN 'behind'
               ELSE 'current' END AS status
FROM checks
