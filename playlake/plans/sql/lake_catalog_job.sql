SELECT 1 AS stage, * FROM @table_inventory(batch_sessions)
UNION ALL SELECT 2, * FROM @table_inventory(appended_sessions)
UNION ALL
SELECT 2, 'live', 'stream_daily_active_users', count(*), count(*) FROM (SELECT DISTINCT watch_date FROM @reports())
