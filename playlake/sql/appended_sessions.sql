SELECT *, DATE '2025-03-01' AS ingestion_date, 'bronze' AS source_system FROM @batch_sessions()
UNION ALL
SELECT * EXCLUDE (started_at), DATE '2025-03-02', 'bronze'
FROM @stream_sessions() AS s
ANTI JOIN watch_history AS b ON s.session_id IS NOT DISTINCT FROM b.session_id
