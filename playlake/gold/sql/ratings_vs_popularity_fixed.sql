SELECT
    movie_id,
    title,
    imdb_rating,
    count(plays.movie_id) AS total_views,
    coalesce(sum(watch_duration_minutes), 0)::BIGINT AS total_watch_minutes
FROM @titles() LEFT JOIN @sessions() AS plays USING (movie_id)
GROUP BY ALL
