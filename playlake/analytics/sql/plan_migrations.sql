WITH earlier AS (
    SELECT user_id, @folded(subscription_plan) AS from_plan, monthly_spend AS old_spend
    FROM @accounts(users)
    WHERE is_active AND user_id IS NOT NULL
),
later AS (
    SELECT user_id, @folded(subscription_plan) AS to_plan, monthly_spend AS new_spend
    FROM @accounts(users_next)
    WHERE is_active AND user_id IS NOT NULL
)
SELECT
    CASE
        WHEN earlier.user_id IS NULL THEN 'joined'
        WHEN later.user_id IS NULL THEN 'left'
        WHEN from_plan IS DISTINCT FROM to_plan THEN 'switched'
        ELSE 'stayed'
    END AS move,
    from_plan,
    to_plan,
    count(*) AS accounts,
    sum(old_spend) AS spend_before,
    sum(new_spend) AS spend_after
FROM earlier
FULL JOIN later ON earlier.user_id = later.user_id
GROUP BY ALL
