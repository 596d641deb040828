WITH gaps AS (
    SELECT span_from, least(span_to, TIMESTAMPTZ '2024-10-30 14:30:00Z') AS span_to
    FROM covered_spans WHERE loaded_windows = 0
), pieces AS (
    SELECT (SELECT max(id) FROM job_queue) + row_number() OVER (ORDER BY span_from, hour)
               AS job_ref,
           greatest(span_from, hour) AS date_from,
           least(span_to, hour + INTERVAL 1 HOUR) AS date_to,
           CASE WHEN span_from > hour THEN 'leading'
                WHEN span_to < hour + INTERVAL 1 HOUR THEN 'trailing'
                ELSE 'normal' END AS window_type
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 1 HOUR, span_from), span_to, INTERVAL 1 HOUR))
                      AS hour
        FROM gaps WHERE span_from < span_to
    )
), fetched AS (
    SELECT pieces.*, count(record_id) AS row_count,
           min(CASE WHEN record_id IS NULL THEN NULL
                    WHEN serial_number IS NULL THEN 'bad_serial_number'
                    WHEN logistics_point_id IS NULL THEN 'bad_logistics_point_id'
                    WHEN logistics_point_name IS NULL THEN 'bad_logistics_point_name' END) AS reason
    FROM pieces LEFT JOIN timed_records ON updated_at BETWEEN date_from AND date_to
    GROUP BY ALL
)
SELECT job_ref, date_from, date_to, window_type,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN row_count = 0 THEN 'empty'
            ELSE 'landed' END AS status,
       reason, row_count
FROM fetched
