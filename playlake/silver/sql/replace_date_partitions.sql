WITH recomputed AS (SELECT * FROM @sessions() WHERE watch_date BETWEEN '2025-02-08' AND '2025-02-14')
SELECT *, DATE '2025-03-02' AS ingestion_date, 'bronze' AS source_system FROM recomputed
UNION ALL
SELECT *, DATE '2025-03-01', 'bronze' FROM @batch_sessions() ANTI JOIN recomputed USING (watch_date)
