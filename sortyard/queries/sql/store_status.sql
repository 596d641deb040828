SELECT *, CASE WHEN unfetched_windows > 0 THEN 'unfetched'
               WHEN pending_maps > 0 THEN 'pending_map'
               WHEN landed_job > state_job THEN 'unmerged'
               WHEN state_job > routed_state_job OR map_job > routed_map_job THEN 'behind'
               WHEN last_refresh >= '2024-10-30 13:10:00Z' THEN 'serving'
               ELSE 'stale' END AS status
FROM (
    SELECT (SELECT coalesce(max(id), 0) FROM job_queue) AS last_job,
           (SELECT date_to FROM job_windows ORDER BY job_ref DESC LIMIT 1) AS resume_point,
           (SELECT coalesce(max(job_ref), 0) FROM ingest_raw) AS landed_job,
           (SELECT coalesce(max(job_ref), 0) FROM ingest_acc) AS state_job,
           (SELECT coalesce(max(job_ref), 0) FROM sort_map) AS map_job,
           (SELECT coalesce(max(job_ref), 0) FROM ingest_acc
            WHERE id IN (SELECT acc_ref FROM derived_cache)) AS routed_state_job,
           (SELECT coalesce(max(job_ref), 0) FROM sort_map
            WHERE id IN (SELECT sortmap_ref FROM derived_cache)) AS routed_map_job,
           (SELECT max(received_at) FROM refreshes
            WHERE received_at <= '2024-10-30 14:30:00Z') AS last_refresh,
           (SELECT count(*) FROM job_windows WHERE date_from <= date_to AND job_ref NOT IN (
                SELECT job_ref FROM ingest_raw UNION SELECT job_ref FROM ingest_acc
           )) AS unfetched_windows,
           (SELECT count(DISTINCT job_ref) FROM pending_entries WHERE is_accepted) AS pending_maps
)
