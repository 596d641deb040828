SELECT response_id, pos, false AS is_error, serial_number, point_id_text, logistics_point_name,
       updated_text
FROM elements
UNION ALL
SELECT response_id, -1, true, NULL, NULL, NULL, NULL FROM responses WHERE items IS NULL
