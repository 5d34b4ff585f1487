WITH plays AS (
    SELECT
        user_id,
        session_id,
        started_at,
        started_at + to_minutes(if(watch_duration_minutes BETWEEN 0 AND 1440, watch_duration_minutes, 0)) AS ended_at
    FROM @reports()
    WHERE user_id IS NOT NULL AND started_at IS NOT NULL
),
marked AS (
    SELECT *, started_at > INTERVAL 30 MINUTE + max(ended_at) OVER (
        PARTITION BY user_id ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_break
    FROM plays
)
SELECT user_id, min(started_at) AS sitting_start, max(ended_at) AS sitting_end, count(DISTINCT session_id) AS sessions
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY started_at) AS sitting FROM marked)
GROUP BY user_id, sitting
