SELECT job_ref AS map_job, numeration, arg_max(port, id) AS port FROM sort_map GROUP BY ALL
