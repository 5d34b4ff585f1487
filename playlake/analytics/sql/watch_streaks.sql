WITH active AS (
    SELECT DISTINCT
        user_id, watch_date, watch_date - dense_rank() OVER (PARTITION BY user_id ORDER BY watch_date)::INTEGER AS run
    FROM @sessions()
    WHERE user_id IS NOT NULL AND watch_date IS NOT NULL
),
runs AS (SELECT user_id, run, count(*) AS span, min(watch_date) AS opens, max(watch_date) AS closes FROM active GROUP BY ALL)
SELECT
    user_id,
    sum(span)::BIGINT AS active_days,
    count(*) AS streaks,
    max(span)::INTEGER AS longest_streak,
    first(opens ORDER BY span DESC, opens) AS streak_start,
    first(closes ORDER BY span DESC, opens) AS streak_end
FROM runs
GROUP BY ALL
