WITH rated AS (
    SELECT movie_id, genre_primary AS genre, imdb_rating::DOUBLE AS rating, count(plays.movie_id) AS views
    FROM @titles() LEFT JOIN @sessions() AS plays USING (movie_id)
    WHERE movie_id IS NOT NULL AND imdb_rating IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY genre ORDER BY rating) + (count(*) OVER (PARTITION BY genre, rating) - 1) / 2 AS x,
        rank() OVER (PARTITION BY genre ORDER BY views) + (count(*) OVER (PARTITION BY genre, views) - 1) / 2 AS y
    FROM rated
)
SELECT
    genre,
    count(*) AS titles,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rating, views) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
FROM ranked
GROUP BY genre
