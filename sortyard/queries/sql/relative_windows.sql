SELECT DISTINCT request_id,
       time_bucket(INTERVAL 1 MILLISECOND, requested_at) - to_hours(24 * greatest(offset_days, 0))
           AS as_of,
       time_bucket(INTERVAL 1 HOUR, as_of) - INTERVAL 1 HOUR AS hour_from,
       time_bucket(INTERVAL 1 HOUR, as_of) AS hour_to,
       as_of - INTERVAL 2 HOUR AS startup_from,
       CASE WHEN backfill_days > 0 THEN as_of - to_hours(24 * backfill_days) END AS backfill_from,
       epoch_ms(hour_to) + 3600000 - epoch_ms(as_of) AS ms_to_next_hour
FROM api_requests
