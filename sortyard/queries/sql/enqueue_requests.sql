SELECT * FROM requested_jobs
