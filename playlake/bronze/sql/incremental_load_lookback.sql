WITH messages AS (
    SELECT DISTINCT message_id, session_id, @read_date(watch_date) AS watch_day, received_at FROM watch_history_stream
)
SELECT
    message_id,
    session_id,
    watch_day,
    CASE
        WHEN received_at < '2025-02-08' THEN DATE '2025-02-08'
        WHEN received_at < '2025-02-15' AND watch_day >= '2025-02-05' THEN DATE '2025-02-15'
        WHEN received_at < '2025-02-22' AND watch_day >= '2025-02-12' THEN DATE '2025-02-22'
        WHEN received_at < '2025-03-01' AND watch_day >= '2025-02-19' THEN DATE '2025-03-01'
    END AS loaded_on
FROM messages
