SELECT serial_number, lag(logistics_point_id) OVER parcel AS from_point,
       logistics_point_id AS to_point,
       epoch_us(updated_at) - epoch_us(lag(updated_at) OVER parcel) AS micros
FROM ingest_raw
WINDOW parcel AS (PARTITION BY serial_number ORDER BY updated_at, id)
QUALIFY from_point <> to_point
