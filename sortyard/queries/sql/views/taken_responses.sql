SELECT * FROM responses
QUALIFY row_number() OVER (
    PARTITION BY job_ref, fetch_id ORDER BY is_usable DESC, attempt, response_id
) = 1
