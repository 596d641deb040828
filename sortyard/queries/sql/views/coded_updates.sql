SELECT *, left(logistics_point_name, 3) AS numeration FROM ingest_raw
