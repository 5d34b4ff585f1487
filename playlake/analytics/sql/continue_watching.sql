WITH last_plays AS (
    FROM @sessions()
    WHERE user_id IS NOT NULL AND watch_date < DATE '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY watch_date DESC, session_id DESC NULLS LAST) = 1
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY watch_date DESC, session_id DESC NULLS LAST)::INT AS position,
    movie_id,
    title,
    watch_date,
    progress_percentage
FROM last_plays
JOIN @titles() USING (movie_id)
WHERE progress_percentage BETWEEN 5 AND 90
QUALIFY position <= 10
