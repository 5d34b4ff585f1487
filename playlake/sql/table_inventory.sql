SELECT 'silver' AS layer, 'movies' AS table_name, count(*) AS row_count, NULL::BIGINT AS watch_dates FROM @titles()
UNION ALL SELECT 'silver', 'users', count(*), NULL FROM @accounts(users)
UNION ALL SELECT 'silver', 'watch_history', count(*), count(DISTINCT [watch_date]) FROM @$1()
UNION ALL
SELECT 'gold', mart, row_count, if(mart IN ('daily_active_users', 'peak_hours'), row_count, NULL)
FROM @mart_summary($1)
