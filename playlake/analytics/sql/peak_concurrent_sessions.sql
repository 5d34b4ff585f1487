WITH marks AS (
    SELECT
        started_at,
        started_at + to_minutes(watch_duration_minutes) AS ended_at,
        unnest(range(date_trunc('minute', started_at), ended_at, INTERVAL 1 MINUTE)) AS mark
    FROM @stream_sessions()
    WHERE watch_duration_minutes BETWEEN 1 AND 1440
)
SELECT mark::DATE AS day, count(*) AS peak_sessions, (hour(mark) * 60 + minute(mark))::INTEGER AS peak_minute
FROM marks
WHERE mark >= started_at
GROUP BY mark
QUALIFY row_number() OVER (PARTITION BY mark::DATE ORDER BY peak_sessions DESC, mark) = 1
