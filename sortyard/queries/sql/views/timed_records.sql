SELECT *, iso_time(updated_text) AS updated_at,
       serial_number IS NULL OR logistics_point_id IS NULL OR logistics_point_name IS NULL
           AS is_broken
FROM feed_records
