SELECT job_ref, record_id, serial_number, updated_at
FROM job_windows JOIN timed_records ON updated_at BETWEEN date_from AND date_to
