WITH marked AS (
    SELECT *, coalesce(received_at - INTERVAL 80 MINUTE > lag(received_at) OVER (
        PARTITION BY channel ORDER BY received_at
    ), true) AS begins
    FROM (SELECT DISTINCT * FROM notifications)
    WHERE channel IS NOT NULL AND received_at IS NOT NULL
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY channel ORDER BY received_at) AS period
    FROM marked
)
SELECT channel, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS signals,
       (SELECT max(received_at) FROM marked) > last_at + INTERVAL 80 MINUTE AS went_silent
FROM numbered
GROUP BY channel, period
