SELECT movie_id, title, imdb_rating, count(*) AS total_views, sum(watch_duration_minutes)::BIGINT AS total_watch_minutes
FROM @titles() LEFT JOIN @sessions() USING (movie_id)
GROUP BY ALL
