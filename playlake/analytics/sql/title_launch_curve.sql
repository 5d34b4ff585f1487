WITH early AS (
    SELECT
        movie_id,
        user_id,
        (watch_date - added_to_platform)::INTEGER AS day_number,
        min(day_number) OVER (PARTITION BY movie_id, user_id) AS first_day
    FROM @sessions() JOIN @titles() USING (movie_id)
    WHERE day_number BETWEEN 0 AND 27
)
SELECT
    movie_id,
    day_number,
    count(*) AS views,
    sum(count(*)) OVER (PARTITION BY movie_id ORDER BY day_number)::BIGINT AS cumulative_views,
    count(DISTINCT user_id) FILTER (day_number = first_day) AS new_viewers
FROM early
GROUP BY movie_id, day_number
