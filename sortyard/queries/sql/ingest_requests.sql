SELECT record_id, max(job_id) AS job_ref, arg_max(request_id, job_id) AS request_id,
       count(*) AS job_count, serial_number, logistics_point_id, logistics_point_name, updated_at
FROM (
    SELECT * FROM requested_jobs JOIN timed_records ON updated_at BETWEEN date_from AND date_to
    QUALIFY NOT bool_or(is_broken) OVER (PARTITION BY job_id)
)
GROUP BY ALL
