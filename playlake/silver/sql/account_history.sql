WITH earlier AS (SELECT *, NULL::VARCHAR AS preferred_language FROM @accounts(users)),
later AS (@accounts(users_next))
SELECT *, DATE '2025-03-01' AS valid_from, NULL::DATE AS valid_until FROM (FROM earlier INTERSECT FROM later)
UNION ALL
SELECT *, DATE '2025-03-01', DATE '2025-03-02' FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, DATE '2025-03-02', NULL FROM (FROM later EXCEPT FROM earlier)
