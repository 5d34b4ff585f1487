WITH shared AS (
    SELECT
        date_trunc('month', watch_date)::DATE AS month,
        movie_id,
        user_id,
        watch_duration_minutes AS played,
        monthly_spend * (played / sum(played) OVER (PARTITION BY user_id, month)) AS earned,
        is_active IS TRUE AND monthly_spend <= 500 AND month BETWEEN '2024-11-01' AND '2025-02-28' AS paid
    FROM @sessions()
    JOIN @accounts(users) USING (user_id)
    WHERE monthly_spend > 0 AND played > 0 AND movie_id IS NOT NULL AND watch_date IS NOT NULL
)
SELECT
    month,
    movie_id,
    count(DISTINCT user_id) FILTER (paid) AS paying_viewers,
    sum(if(paid, played, 0))::BIGINT AS paid_minutes,
    sum(if(paid, earned, 0)) AS attributed_spend,
    sum(if(paid, 0, earned)) AS doubtful_spend
FROM shared
GROUP BY ALL
