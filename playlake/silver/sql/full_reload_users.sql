SELECT *, DATE '2025-03-02' AS ingestion_date, 'bronze' AS source_system FROM @accounts(users_next)
