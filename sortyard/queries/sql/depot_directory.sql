SELECT logistics_point_id, numeration, count(*) AS update_count,
       count(DISTINCT logistics_point_name) AS name_count, min(updated_at) AS first_seen,
       max(updated_at) AS last_seen,
       last(logistics_point_name ORDER BY updated_at, id) AS latest_name,
       count(*) OVER (PARTITION BY numeration) AS depots_with_code
FROM coded_updates
GROUP BY logistics_point_id, numeration
