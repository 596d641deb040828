SELECT *, bool_and(
    job_ref IS NOT NULL AND serial_number IS NOT NULL AND logistics_point_id IS NOT NULL
    AND logistics_point_name IS NOT NULL AND updated_at IS NOT NULL
) OVER (PARTITION BY load_id) AS can_load
FROM (
    SELECT load_id,
           unnest(range(
               greatest(len(serial_numbers), len(point_ids), len(point_names), len(update_times))
           ))::INT AS pos,
           job_ref, unnest(serial_numbers) AS serial_number,
           unnest(point_ids) AS logistics_point_id, unnest(point_names) AS logistics_point_name,
           unnest(update_times) AS updated_at
    FROM bulk_loads
)
