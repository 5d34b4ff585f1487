SELECT *, DATE '2025-03-01' AS ingestion_date, 'bronze' AS source_system FROM @titles()
