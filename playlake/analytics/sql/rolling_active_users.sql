SELECT
    day,
    count(DISTINCT user_id) FILTER (watch_date = day) AS dau,
    count(DISTINCT user_id) FILTER (watch_date > day - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM (SELECT unnest(generate_series(DATE '2024-11-01', DATE '2025-02-28', INTERVAL 1 DAY))::DATE AS day)
LEFT JOIN @sessions() ON watch_date BETWEEN day - 29 AND day
GROUP BY day
