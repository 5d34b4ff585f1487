SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY total_watch_minutes DESC NULLS LAST, movie_id)::INTEGER AS position,
    * EXCLUDE (country)
FROM (
    SELECT
        location_country AS country,
        movie_id,
        title,
        sum(watch_duration_minutes)::BIGINT AS total_watch_minutes,
        count(*) AS total_views
    FROM @sessions() JOIN @titles() USING (movie_id)
    GROUP BY ALL
)
QUALIFY position <= 10
