WITH volumes AS (
    SELECT day, count(watch_date) AS sessions
    FROM (SELECT unnest(generate_series(DATE '2024-11-01', DATE '2025-02-28', INTERVAL 1 DAY))::DATE AS day)
    LEFT JOIN @sessions() ON watch_date = day
    GROUP BY day
)
SELECT
    day,
    sessions,
    median(sessions) OVER (PARTITION BY dayofweek(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS expected,
    CASE WHEN sessions < 0.5 * expected THEN 'low' WHEN sessions > 1.5 * expected THEN 'high' ELSE 'normal' END AS flag
FROM volumes
QUALIFY day >= '2024-11-29'
