SELECT movie_id, title, sum(watch_duration_minutes)::BIGINT AS total_watch_minutes, count(*) AS total_views
FROM @sessions() JOIN @titles() USING (movie_id)
GROUP BY ALL
