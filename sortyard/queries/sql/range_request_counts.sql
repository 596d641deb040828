SELECT request_id,
       CASE WHEN date_from <> '' AND date_to <> '' THEN 'ok' ELSE 'refused' END AS status,
       count(record_id) AS record_count, min(updated_at) AS first_at, max(updated_at) AS last_at
FROM timed_requests LEFT JOIN timed_records ON updated_at BETWEEN starts_at AND ends_at
WHERE endpoint = 'data'
GROUP BY ALL
