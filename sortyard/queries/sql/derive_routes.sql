SELECT p.id AS acc_ref, e.id AS sortmap_ref, serial_number, port, p.job_ref AS state_job,
       e.job_ref AS map_job
FROM last_inserted p JOIN newest_entries e USING (numeration)
