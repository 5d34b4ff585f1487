SELECT watch_date, count(DISTINCT user_id) AS dau, count(DISTINCT session_id) AS sessions FROM @reports() GROUP BY ALL
