WITH monthly AS (
    SELECT date_trunc('month', watch_date)::DATE AS month, genre_primary AS genre, count(*) AS views
    FROM @sessions() JOIN @titles() USING (movie_id)
    WHERE watch_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    monthly.*,
    monthly.views / sum(monthly.views) OVER (PARTITION BY monthly.month) AS view_share,
    coalesce(earlier.views, 0) AS previous_views,
    (monthly.views - earlier.views) / earlier.views AS growth
FROM monthly
LEFT JOIN monthly AS earlier
    ON earlier.genre IS NOT DISTINCT FROM monthly.genre AND earlier.month + INTERVAL 1 MONTH = monthly.month
