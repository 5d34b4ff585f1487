SELECT
    hour(started_at)::INTEGER AS watch_hour,
    count(*) AS sessions,
    sum(watch_duration_minutes)::BIGINT AS total_watch_minutes,
    count(*) = max(count(*)) OVER () AS is_peak
FROM @stream_sessions()
WHERE started_at IS NOT NULL
GROUP BY 1
