WITH periods AS (
    SELECT received_at + INTERVAL 80 MINUTE AS stale_after,
           lead(received_at) OVER (ORDER BY received_at) AS fresh_again
    FROM refreshes
    QUALIFY fresh_again IS NULL OR fresh_again > stale_after
)
SELECT stale_after, fresh_again, count(DISTINCT request_id) AS refused,
       count(DISTINCT barcode) AS barcodes
FROM periods
LEFT JOIN lookup_requests
    ON requested_at > stale_after AND (fresh_again IS NULL OR requested_at < fresh_again)
GROUP BY ALL
