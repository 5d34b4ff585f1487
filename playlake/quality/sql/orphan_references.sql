WITH plays AS (@sessions())
SELECT
    kind,
    missing_id,
    count(*) AS sessions,
    sum(watch_duration_minutes)::BIGINT AS total_watch_minutes,
    max(watch_date) AS last_watch_date
FROM (
    SELECT 'movie' AS kind, movie_id AS missing_id, * FROM plays ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'user', user_id, * FROM plays ANTI JOIN users USING (user_id)
)
GROUP BY ALL
