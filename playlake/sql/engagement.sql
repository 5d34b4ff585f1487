SELECT
    user_id,
    count(*) AS sessions,
    sum(watch_duration_minutes)::BIGINT AS total_watch_minutes,
    avg(watch_duration_minutes) AS avg_session_minutes,
    max(watch_date) AS last_watch_date
FROM @$1()
GROUP BY ALL
