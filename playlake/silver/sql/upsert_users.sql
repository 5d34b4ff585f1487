WITH stored AS (@accounts(users)),
later AS (SELECT * EXCLUDE (preferred_language) FROM @accounts(users_next))
SELECT *, DATE '2025-03-01' AS ingestion_date, 'bronze' AS source_system, false AS is_removed
FROM (FROM later INTERSECT FROM stored)
UNION ALL
SELECT *, DATE '2025-03-02', 'bronze', false FROM (FROM later EXCEPT FROM stored)
UNION ALL
SELECT *, DATE '2025-03-01', 'bronze', true FROM stored ANTI JOIN later ON stored.user_id IS NOT DISTINCT FROM later.user_id
