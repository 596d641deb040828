SELECT serial_number, id AS route_id, port FROM last_logged
