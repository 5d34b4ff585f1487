WITH members AS (
    SELECT
        user_id,
        date_trunc('month', subscription_start_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM @accounts(users)
    WHERE user_id IS NOT NULL AND subscription_start_date IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, watch_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_accounts,
    active_accounts / cohort_size AS retention
FROM members JOIN @sessions() USING (user_id)
WHERE months_since >= 0
GROUP BY 1, 2, 3
