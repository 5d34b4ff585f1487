WITH latest AS (
    SELECT DISTINCT ON (session_id) * EXCLUDE (started_at, received_at, message_id)
    FROM @reports()
    ORDER BY received_at DESC, message_id DESC
)
SELECT *, 'kept' AS outcome
FROM @batch_sessions() AS b
ANTI JOIN latest ON b.session_id IS NOT DISTINCT FROM latest.session_id
UNION ALL
SELECT
    *,
    CASE
        WHEN EXISTS (FROM watch_history AS b WHERE b.session_id IS NOT DISTINCT FROM latest.session_id) THEN 'updated'
        ELSE 'inserted'
    END
FROM latest
