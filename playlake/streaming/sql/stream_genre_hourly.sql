SELECT date_trunc('hour', started_at) AS hour_start, genre_primary AS genre, count(DISTINCT session_id) AS views
FROM watch_history_stream JOIN @titles() USING (movie_id)
WHERE session_id IS NOT NULL AND started_at IS NOT NULL
GROUP BY ALL
