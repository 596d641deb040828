SELECT * FROM derived_cache
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY id DESC) = 1
