SELECT
    @read_date(watch_date) AS watch_day,
    count(*) AS row_count,
    count(DISTINCT session_id) AS distinct_sessions,
    (SELECT count(*) FROM watch_history) AS saved_offset
FROM watch_history
GROUP BY watch_day
