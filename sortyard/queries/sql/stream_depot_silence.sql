SELECT logistics_point_id, updated_at AS last_heard,
       lead(updated_at) OVER (PARTITION BY logistics_point_id ORDER BY updated_at) AS heard_again
FROM (SELECT DISTINCT logistics_point_id, updated_at FROM ingest_raw)
QUALIFY coalesce(heard_again, max(updated_at) OVER ()) > last_heard + INTERVAL 80 MINUTE
