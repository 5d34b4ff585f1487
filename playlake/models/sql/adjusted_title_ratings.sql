WITH RECURSIVE rated AS MATERIALIZED (
    SELECT user_id, movie_id, user_rating, avg(user_rating) OVER () AS overall
    FROM @sessions()
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND user_rating BETWEEN 1 AND 5
),
of_title (sweep, movie_id, shift) AS (
    SELECT 1, movie_id, sum(user_rating - overall) / (count(*) + 5) FROM rated GROUP BY movie_id
    UNION ALL
    SELECT sweep + 1, movie_id, sum(user_rating - overall - shift) / (count(*) + 5)
    FROM rated
    JOIN (
        SELECT sweep, user_id, sum(user_rating - overall - shift) / (count(*) + 5) AS shift
        FROM rated JOIN of_title USING (movie_id)
        GROUP BY sweep, user_id
    ) USING (user_id)
    WHERE sweep < 10
    GROUP BY sweep, movie_id
)
SELECT movie_id, count(*) AS ratings, avg(user_rating) AS mean_rating, min(overall + shift) AS adjusted_rating
FROM rated JOIN of_title USING (movie_id)
WHERE sweep = 10
GROUP BY movie_id
