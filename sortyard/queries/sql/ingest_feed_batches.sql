SELECT job_ref, fetch_id, pos, serial_number, logistics_point_id, logistics_point_name, updated_at
FROM landed_elements
