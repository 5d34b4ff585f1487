WITH active AS (
    SELECT DISTINCT user_id, watch_date - (isodow(watch_date)::INT - 1) AS week
    FROM @sessions()
    WHERE user_id IS NOT NULL AND watch_date < DATE '2025-03-01'
),
compared AS (
    SELECT user_id, week, watched, watched_before, week = min(week) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT *, true AS watched FROM active)
    FULL JOIN (SELECT user_id, week + 7 AS week, true AS watched_before FROM active) USING (user_id, week)
)
SELECT
    week,
    count(watched) AS viewers,
    count(*) FILTER (is_first) AS new_viewers,
    count(*) FILTER (watched AND watched_before) AS retained_viewers,
    count(*) FILTER (watched_before IS NULL AND NOT is_first) AS returned_viewers,
    CASE WHEN week + 7 <= DATE '2025-03-01' THEN count(*) FILTER (watched IS NULL) END AS lost_viewers
FROM compared
WHERE week < DATE '2025-03-01'
GROUP BY week
