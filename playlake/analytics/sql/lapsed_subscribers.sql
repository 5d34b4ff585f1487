SELECT
    user_id,
    subscription_plan,
    monthly_spend,
    max(watch_date) AS last_watch_date,
    (DATE '2025-03-01' - max(watch_date))::INTEGER AS days_idle
FROM @accounts(users) LEFT JOIN (FROM @sessions() WHERE watch_date < '2025-03-01') USING (user_id)
WHERE user_id IS NOT NULL AND is_active
GROUP BY 1, 2, 3
HAVING count(*) FILTER (watch_date >= '2025-01-30') = 0
