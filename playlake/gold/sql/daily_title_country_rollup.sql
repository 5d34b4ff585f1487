SELECT
    watch_date,
    movie_id,
    location_country,
    count(*) AS sessions,
    sum(watch_duration_minutes)::BIGINT AS total_watch_minutes,
    sum(progress_percentage) AS progress_sum,
    count(progress_percentage) AS progress_count
FROM @sessions()
GROUP BY ALL
