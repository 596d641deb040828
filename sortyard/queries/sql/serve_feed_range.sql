SELECT record_id, serial_number, logistics_point_id, logistics_point_name, updated_at
FROM timed_records
WHERE updated_at BETWEEN '2024-10-27 00:00:00Z' AND '2024-10-28 11:00:00Z'
