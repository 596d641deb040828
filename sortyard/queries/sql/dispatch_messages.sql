SELECT job_ref AS job_id, payload ->> '$.dateFrom' AS date_from, payload ->> '$.dateTo' AS date_to,
       payload ->> '$.type' AS window_type, local[1] AS local_from, local[2] AS local_to,
       '{"job_id":' || job_ref || ',"data":' || payload || '}' AS message
FROM (
    SELECT job_ref, payload, list_transform(
        [date_from, date_to],
        lambda t: strftime(timezone('Europe/Skopje', t), '%Y-%m-%dT%H:%M:%S.%g') || printf(
            '+%02d:00', date_diff('hour', timezone('UTC', t), timezone('Europe/Skopje', t))
        )
    ) AS local
    FROM job_windows
)
