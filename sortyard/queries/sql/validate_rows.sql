SELECT 'feed_records' AS table_name, record_id AS row_id, 'null_serial_number' AS rule
FROM feed_records WHERE serial_number IS NULL
UNION
SELECT 'feed_records', record_id, 'null_point_id' FROM feed_records WHERE logistics_point_id IS NULL
UNION
SELECT 'feed_records', record_id, 'null_point_name'
FROM feed_records WHERE logistics_point_name IS NULL
UNION
SELECT 'feed_records', record_id, 'bad_time' FROM timed_records WHERE updated_at IS NULL
UNION
SELECT 'api_requests', request_id, 'bad_endpoint'
FROM api_requests WHERE endpoint IS NULL OR endpoint NOT IN ('ingest', 'preload', 'data')
UNION
SELECT 'api_requests', request_id, 'bad_days'
FROM api_requests WHERE endpoint = 'preload' AND coalesce(backfill_days, 0) < 1
UNION
SELECT 'api_requests', request_id, 'duplicate_id'
FROM api_requests GROUP BY request_id HAVING count(*) > 1
UNION
SELECT 'bulk_loads', load_id, 'unknown_job'
FROM bulk_loads ANTI JOIN job_queue ON job_ref = id AND job_type = 'ingest'
