SELECT * FROM elements
WHERE response_id IN (SELECT response_id FROM taken_responses)
  AND job_ref NOT IN (SELECT job_ref FROM taken_responses WHERE NOT is_usable)
QUALIFY NOT bool_or(is_broken) OVER (PARTITION BY job_ref)
