SELECT serial_number, count(*) AS update_estimate
FROM ingest_raw
GROUP BY ALL
HAVING 1000 * count(*) >= (SELECT count(*) FROM ingest_raw)
