WITH proposed AS (
    SELECT job_ref AS map_job, numeration, arg_max(port, pos) AS port
    FROM pending_entries WHERE is_accepted GROUP BY ALL
), loads AS (
    SELECT map_job, port AS busiest_port, count(serial_number) AS busiest_port_parcels
    FROM proposed LEFT JOIN active_parcels USING (numeration)
    GROUP BY map_job, port
    QUALIFY row_number() OVER (PARTITION BY map_job ORDER BY busiest_port_parcels DESC, port) = 1
)
SELECT loads.*, count(n.port) AS routed, count(*) FILTER (n.port <> o.port) AS moved,
       count(n.port) FILTER (o.port IS NULL) AS gained,
       count(o.port) FILTER (n.port IS NULL) AS lost
FROM loads
LEFT JOIN active_parcels p ON true
LEFT JOIN newest_ports o ON o.numeration = p.numeration
LEFT JOIN proposed n ON n.map_job = loads.map_job AND n.numeration = p.numeration
GROUP BY ALL
