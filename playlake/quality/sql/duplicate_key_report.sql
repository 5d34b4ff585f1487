FROM (
    SELECT 'movies' AS table_name, movie_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS versions
    FROM movies AS t GROUP BY ALL
    UNION ALL
    SELECT 'users', user_id, count(*), count(DISTINCT t) FROM users AS t GROUP BY ALL
    UNION ALL
    SELECT 'watch_history', session_id, count(*), count(DISTINCT t) FROM watch_history AS t GROUP BY ALL
    UNION ALL
    SELECT 'watch_history_stream', session_id, count(*), count(DISTINCT t) FROM watch_history_stream AS t GROUP BY ALL
)
WHERE row_count > 1
