WITH compared AS (
    SELECT
        user_id,
        CASE WHEN a.user_id IS NULL THEN 'added' WHEN b.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        concat_ws(
            ',',
            CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
            CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
            CASE WHEN a.age IS DISTINCT FROM b.age THEN 'age' END,
            CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
            CASE WHEN a.state_province IS DISTINCT FROM b.state_province THEN 'state_province' END,
            CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
            CASE WHEN a.subscription_plan IS DISTINCT FROM b.subscription_plan THEN 'subscription_plan' END,
            CASE WHEN a.subscription_start_date IS DISTINCT FROM b.subscription_start_date
                THEN 'subscription_start_date' END,
            CASE WHEN a.is_active IS DISTINCT FROM b.is_active THEN 'is_active' END,
            CASE WHEN a.monthly_spend IS DISTINCT FROM b.monthly_spend THEN 'monthly_spend' END,
            CASE WHEN a.created_at IS DISTINCT FROM b.created_at THEN 'created_at' END,
            CASE WHEN a.phone IS DISTINCT FROM b.phone THEN 'phone' END
        ) AS differing
    FROM @accounts(users) AS a
    FULL JOIN @accounts(users_next) AS b USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT user_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE change <> 'changed' OR differing <> ''
