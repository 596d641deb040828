SELECT batch AS job_ref,
       count(*) FILTER (phase = 'in_batch') AS in_batch,
       count(*) FILTER (phase = 'aged') AS aged,
       count(*) FILTER (phase = 'suppressed') AS suppressed,
       count(*) FILTER (phase = 'carried') AS carried,
       in_batch + carried AS snapshot_size
FROM parcels_at_batches
GROUP BY batch
