SELECT *, job_ref < max(job_ref) OVER (ORDER BY id) AS is_late FROM coded_updates
