SELECT n.serial_number, n.job_ref, n.updated_at, o.job_ref AS previous_job,
       o.updated_at AS previous_updated_at, n.numeration <> o.numeration AS code_changed
FROM batch_winners o
JOIN batch_winners n ON n.serial_number = o.serial_number AND n.job_ref = o.next_job
WHERE n.updated_at < o.updated_at
