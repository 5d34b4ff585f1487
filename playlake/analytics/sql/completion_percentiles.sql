SELECT
    movie_id,
    count(*) AS sessions,
    quantile_cont(progress_percentage::DOUBLE, 0.25) AS p25,
    quantile_cont(progress_percentage::DOUBLE, 0.5) AS p50,
    quantile_cont(progress_percentage::DOUBLE, 0.75) AS p75
FROM @sessions()
WHERE movie_id IS NOT NULL AND progress_percentage BETWEEN 0 AND 100
GROUP BY ALL
