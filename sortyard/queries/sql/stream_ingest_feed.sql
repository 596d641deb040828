SELECT response_id, pos, job_ref,
       serial_number, logistics_point_id, logistics_point_name, updated_at
FROM elements
WHERE is_usable
QUALIFY NOT bool_or(is_broken) OVER (PARTITION BY response_id)
