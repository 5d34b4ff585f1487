WITH titles AS (@titles()), accounts AS (@accounts(users)), plays AS (@sessions()),
frequencies AS (
    SELECT *, count(*) AS times
    FROM (
        SELECT 'movies' AS table_name, * FROM @cells(titles)
        UNION ALL SELECT 'users', * FROM @cells(accounts)
        UNION ALL SELECT 'watch_history', * FROM @cells(plays)
    )
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    sum(times)::BIGINT AS row_count,
    coalesce(sum(times) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
    count(cell) AS distinct_values,
    coalesce(max(times) FILTER (cell IS NOT NULL), 0) / sum(times) AS commonest_share
FROM frequencies
GROUP BY ALL
