SELECT * FROM sort_map WHERE job_ref = (SELECT max(job_ref) FROM sort_map)
