WITH attempts AS (
    SELECT job_ref, count(*) AS responses, count(*) FILTER (http_status IS NULL) AS timeouts,
           count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS http_errors,
           count(*) FILTER (http_status BETWEEN 200 AND 299 AND NOT is_usable) AS bad_bodies,
           count(DISTINCT fetch_id) AS fetches,
           count(DISTINCT fetch_id) FILTER (attempt > 1) AS retried_fetches
    FROM responses GROUP BY ALL
), results AS (
    SELECT job_ref, count(*) FILTER (NOT is_usable) AS failed_fetches,
           coalesce(sum(len(items)) FILTER (is_usable), 0)::BIGINT AS elements
    FROM taken_responses GROUP BY ALL
)
SELECT * FROM attempts JOIN results USING (job_ref)
