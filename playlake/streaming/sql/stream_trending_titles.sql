SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT user_id) DESC, movie_id)::INTEGER AS position,
    movie_id,
    count(DISTINCT user_id) AS viewers
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM watch_history_stream
    WHERE movie_id IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY window_start, movie_id
QUALIFY position <= 5
