SELECT serial_number, job_ref AS source_job, numeration, updated_at FROM active_parcels
