SELECT
    watch_date,
    count(*) FILTER (watch_date IS NULL OR watch_date >= '2024-12-01') AS silver_rows,
    count(*) FILTER (watch_date < '2024-12-01') AS archived_rows,
    count(*) AS sessions,
    count(DISTINCT user_id) AS dau,
    sum(watch_duration_minutes)::BIGINT AS total_watch_minutes
FROM @sessions()
GROUP BY watch_date
