SELECT *, serial_number IS NULL OR logistics_point_id IS NULL OR logistics_point_name IS NULL
              OR updated_at IS NULL AS is_broken
FROM (
    SELECT response_id, job_ref, fetch_id, is_usable, pos::INT AS pos,
           item ->> '$.serialNumber' AS serial_number,
           item ->> '$.logisticsPointId' AS point_id_text,
           item ->> '$.logisticsPointName' AS logistics_point_name,
           item ->> '$.updatedAt' AS updated_text,
           CASE WHEN regexp_full_match(point_id_text, '[+-]?\d+')
                THEN TRY_CAST(point_id_text AS BIGINT) END AS logistics_point_id,
           iso_time(updated_text) AS updated_at
    FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS pos FROM responses)
)
