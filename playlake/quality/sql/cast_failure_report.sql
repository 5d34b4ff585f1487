WITH targets (table_name, target_type, names) AS (
    VALUES
        ('movies', 'int', ['release_year', 'duration_minutes', 'number_of_seasons', 'number_of_episodes']),
        ('movies', 'float', ['imdb_rating']),
        ('movies', 'double', ['production_budget', 'box_office_revenue']),
        ('movies', 'boolean', ['is_platform_original', 'content_warning']),
        ('movies', 'date', ['added_to_platform']),
        ('users', 'int', ['age']),
        ('users', 'date', ['subscription_start_date']),
        ('users', 'boolean', ['is_active']),
        ('users', 'double', ['monthly_spend']),
        ('users', 'timestamp', ['created_at']),
        ('watch_history', 'date', ['watch_date']),
        ('watch_history', 'int', ['watch_duration_minutes', 'user_rating']),
        ('watch_history', 'float', ['progress_percentage']),
        ('watch_history', 'boolean', ['is_download'])
),
cells AS (
    SELECT 'movies' AS table_name, column_name, cell
    FROM movies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE movie_id))
    UNION ALL
    SELECT 'users', column_name, cell
    FROM users UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE user_id))
    UNION ALL
    SELECT 'watch_history', column_name, cell
    FROM watch_history UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (session_id, user_id, movie_id)))
),
checked AS (
    SELECT *, CASE target_type
        WHEN 'int' THEN @read_int(cell) IS NOT NULL
        WHEN 'float' THEN @read_fractional(cell, FLOAT) IS NOT NULL
        WHEN 'double' THEN @read_fractional(cell, DOUBLE) IS NOT NULL
        WHEN 'boolean' THEN @read_boolean(cell) IS NOT NULL
        WHEN 'date' THEN @read_date(cell) IS NOT NULL
        WHEN 'timestamp' THEN @read_timestamp(cell) IS NOT NULL
    END AS readable
    FROM (SELECT table_name, target_type, unnest(names) AS column_name FROM targets)
    LEFT JOIN (SELECT *, true AS is_cell FROM cells) USING (table_name, column_name)
)
SELECT
    table_name,
    column_name,
    target_type,
    count(is_cell) FILTER (coalesce(cell, '') = '') AS missing_rows,
    count(is_cell) FILTER (cell <> '' AND NOT readable) AS unreadable_rows,
    count(is_cell) FILTER (readable) AS readable_rows
FROM checked
GROUP BY ALL
