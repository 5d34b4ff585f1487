WITH per_account AS (
    SELECT
        user_id, subscription_plan, country, monthly_spend,
        count(plays.user_id) AS played,
        coalesce(sum(watch_duration_minutes), 0) AS watched
    FROM @accounts(users) LEFT JOIN @sessions() AS plays USING (user_id)
    GROUP BY ALL
)
SELECT
    subscription_plan,
    country,
    count(*) AS accounts,
    count(*) FILTER (played > 0) AS watching_accounts,
    sum(played)::BIGINT AS sessions,
    sum(watched)::BIGINT AS total_watch_minutes,
    sum(monthly_spend) AS total_monthly_spend
FROM per_account
GROUP BY ALL
