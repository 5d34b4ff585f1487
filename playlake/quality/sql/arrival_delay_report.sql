WITH delays AS (
    SELECT (received_at::DATE - @read_date(watch_date))::INTEGER AS delay_days, count(DISTINCT message_id) AS messages
    FROM watch_history_stream
    GROUP BY ALL
)
SELECT
    *,
    (SELECT sum(messages) FROM delays AS sooner WHERE sooner.delay_days <= delays.delay_days)
        / (SELECT sum(messages) FROM delays WHERE delay_days IS NOT NULL) AS cumulative_share
FROM delays
