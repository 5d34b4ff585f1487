WITH versions AS (
    SELECT DISTINCT ON (user_id, extract_date) * FROM @account_rows(users_monthly) ORDER BY ALL DESC NULLS LAST
)
SELECT
    session_id, s.user_id, movie_id, watch_date, watch_duration_minutes,
    extract_date, subscription_plan, monthly_spend, is_active
FROM @sessions() AS s
LEFT JOIN versions AS v ON s.user_id = v.user_id AND extract_date <= watch_date
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY extract_date DESC) = 1
