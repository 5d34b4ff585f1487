SELECT location_country AS country, count(*) AS sessions, sum(watch_duration_minutes)::BIGINT AS total_watch_minutes
FROM @sessions()
GROUP BY ALL
