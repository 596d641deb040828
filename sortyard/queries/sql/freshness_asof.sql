SELECT request_id, last_refresh, last_refresh + INTERVAL 80 MINUTE AS expires_at, is_stale,
       CASE WHEN is_stale THEN 0 ELSE (epoch_us(expires_at) - epoch_us(requested_at)) // 1000 END
           AS remaining_ms
FROM lookups
