SELECT *, bronze_rows - silver_rows AS rows_removed
FROM (
    SELECT 'movies' AS table_name, count(*) AS bronze_rows, count(DISTINCT [movie_id]) AS silver_rows FROM movies
    UNION ALL
    SELECT 'users', count(*), count(DISTINCT [user_id]) FROM users
    UNION ALL
    SELECT 'watch_history', count(*), count(DISTINCT [session_id])
    FROM (SELECT session_id FROM watch_history UNION ALL SELECT session_id FROM watch_history_stream)
)
