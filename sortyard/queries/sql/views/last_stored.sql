SELECT * FROM ingest_acc
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY job_ref DESC, id DESC) = 1
