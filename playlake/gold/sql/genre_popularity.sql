SELECT genre_primary AS genre, count(*) AS views, sum(watch_duration_minutes)::BIGINT AS total_watch_minutes
FROM @sessions() JOIN @titles() USING (movie_id)
GROUP BY ALL
