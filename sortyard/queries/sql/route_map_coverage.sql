WITH used AS (
    SELECT numeration, count(*) AS parcels FROM last_updates GROUP BY ALL
), listed AS (
    SELECT numeration, count(*) AS entries, list_sort(list(DISTINCT port)) AS port_list,
           arg_max(port, id) AS chosen_port
    FROM newest_entries GROUP BY ALL
)
SELECT numeration, coalesce(u.parcels, 0) AS parcels, coalesce(l.entries, 0) AS entries,
       array_to_string(port_list, ',') AS ports, chosen_port,
       CASE WHEN l.entries IS NULL THEN 'unmapped'
            WHEN u.parcels IS NULL THEN 'unused'
            WHEN len(port_list) > 1 THEN 'ambiguous'
            ELSE 'ok' END AS status
FROM used u FULL JOIN listed l USING (numeration)
