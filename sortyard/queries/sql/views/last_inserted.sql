SELECT * FROM ingest_acc WHERE id IN (SELECT max(id) FROM ingest_acc GROUP BY serial_number)
