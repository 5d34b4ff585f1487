SELECT watch_date, count(DISTINCT user_id) AS dau, sum(watch_duration_minutes)::BIGINT AS total_watch_minutes
FROM @sessions()
GROUP BY ALL
