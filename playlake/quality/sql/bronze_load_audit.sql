SELECT
    watch_day,
    count(*) AS source_rows,
    count(*) FILTER (loaded) AS bronze_rows,
    CASE WHEN bronze_rows < source_rows THEN 'behind' ELSE 'complete' END AS status
FROM (
    SELECT watch_day, session_id IS NULL OR watch_day IS NULL OR watch_day <= DATE '2025-03-01' AS loaded
    FROM (SELECT session_id, @read_date(watch_date) AS watch_day FROM watch_history)
)
GROUP BY watch_day
