SELECT from_point, to_point, count(*) AS moves, count(DISTINCT serial_number) AS parcels,
       sum(micros)::DOUBLE / count(*) / 1e6 AS mean_seconds, median(micros) / 1e6 AS median_seconds
FROM moves
GROUP BY ALL
