SELECT *, bool_and(numeration IS NOT NULL AND port IS NOT NULL) OVER (PARTITION BY job_ref)
              AS is_accepted
FROM (
    SELECT id AS job_ref, pos::INT AS pos, left(item ->> '$.numeration', 3) AS numeration,
           CASE WHEN regexp_full_match(item ->> '$.port', '[+-]?\d+')
                THEN TRY_CAST(item ->> '$.port' AS INT) END AS port
    FROM (
        SELECT id, unnest(json_extract(payload, '$[*]')) AS item,
               unnest(range(json_array_length(payload)::BIGINT)) AS pos
        FROM job_queue
        WHERE job_type = 'sort_map' AND id NOT IN (SELECT job_ref FROM sort_map)
    )
)
