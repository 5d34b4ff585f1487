SELECT
    user_id,
    genre_primary AS genre,
    count(*) AS views,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share,
    count(*) OVER (PARTITION BY user_id) AS genres_watched
FROM @sessions() JOIN @titles() USING (movie_id)
WHERE user_id IS NOT NULL AND genre_primary <> ''
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY views DESC, genre) = 1
