SELECT
    watch_date,
    count(DISTINCT user_id) AS dau,
    count(*) AS sessions,
    sum(watch_duration_minutes)::BIGINT AS total_watch_minutes,
    bool_or(ingestion_date = '2025-03-02') AS refreshed
FROM @appended_sessions()
GROUP BY ALL
