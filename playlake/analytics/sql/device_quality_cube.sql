SELECT
    ['device_quality', 'device', 'quality', 'all'][grouping(device_type, quality) + 1] AS level,
    device_type,
    quality,
    count(*) AS sessions,
    count(DISTINCT user_id) AS viewers,
    sum(watch_duration_minutes)::BIGINT AS total_watch_minutes,
    count(*) FILTER (is_download) AS downloads
FROM @sessions()
GROUP BY CUBE (device_type, quality)
