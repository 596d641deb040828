SELECT *, coalesce(requested_at > last_refresh + INTERVAL 80 MINUTE, true) AS is_stale
FROM (
    SELECT *, (SELECT max(received_at) FROM refreshes WHERE received_at <= requested_at)
                  AS last_refresh
    FROM (SELECT DISTINCT * FROM lookup_requests)
)
