SELECT numeration, arg_max(port, id) AS port FROM newest_entries GROUP BY ALL
