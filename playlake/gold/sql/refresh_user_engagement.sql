WITH arrivals AS (
    SELECT user_id, count(*) FILTER (ingestion_date = '2025-03-02') AS new_sessions
    FROM @appended_sessions()
    GROUP BY ALL
)
SELECT mart.*, new_sessions
FROM @engagement(appended_sessions) AS mart
JOIN arrivals ON mart.user_id IS NOT DISTINCT FROM arrivals.user_id
