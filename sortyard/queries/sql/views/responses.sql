SELECT *, coalesce(http_status BETWEEN 200 AND 299 AND items IS NOT NULL, false) AS is_usable
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN
                  CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
              END AS items
    FROM (SELECT DISTINCT * FROM feed_responses)
)
