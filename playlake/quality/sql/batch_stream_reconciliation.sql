SELECT
    CASE WHEN b.session_id IS NULL THEN s.watch_date ELSE b.watch_date END AS watch_date,
    CASE
        WHEN s.session_id IS NULL THEN 'batch_only'
        WHEN b.session_id IS NULL THEN 'stream_only'
        WHEN b IS NOT DISTINCT FROM s THEN 'equal'
        ELSE 'different'
    END AS status,
    count(*) AS sessions,
    sum(b.watch_duration_minutes)::BIGINT AS batch_minutes,
    sum(s.watch_duration_minutes)::BIGINT AS stream_minutes
FROM @batch_sessions() AS b
FULL JOIN (SELECT * EXCLUDE (started_at) FROM @stream_sessions()) AS s ON b.session_id = s.session_id
WHERE coalesce(b.session_id, s.session_id) IS NOT NULL
GROUP BY 1, 2
