SELECT record_id, serial_number, logistics_point_id, left(logistics_point_name, 3) AS numeration,
       updated_at,
       strftime(wall_clock, '%Y-%m-%dT%H:%M:%S.%g')
           || printf('+%02d:00', date_diff('hour', timezone('UTC', updated_at), wall_clock))
           AS local_text
FROM (SELECT *, timezone('Europe/Skopje', updated_at) AS wall_clock FROM timed_records)
