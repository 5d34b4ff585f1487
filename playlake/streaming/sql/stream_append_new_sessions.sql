SELECT *, DATE '2025-03-01' AS ingestion_date, 'bronze' AS source_system FROM @batch_sessions()
UNION ALL
SELECT * EXCLUDE (started_at, received_at, message_id), DATE '2025-03-02', 'bronze'
FROM (SELECT DISTINCT ON (session_id) * FROM @reports() ORDER BY received_at, message_id) AS earliest
ANTI JOIN watch_history AS b ON earliest.session_id IS NOT DISTINCT FROM b.session_id
