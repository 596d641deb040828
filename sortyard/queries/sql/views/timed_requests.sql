SELECT DISTINCT *, iso_time(date_from) AS starts_at, iso_time(date_to) AS ends_at FROM api_requests
