SELECT
    source, session_id, user_id, movie_id, watch_date,
    concat_ws(
        ',',
        CASE WHEN session_id IS NULL THEN 'no_session_id' END,
        CASE WHEN user_id IS NULL THEN 'no_user_id' END,
        CASE WHEN movie_id IS NULL THEN 'no_movie_id' END,
        CASE WHEN @read_date(watch_date) IS NULL THEN 'no_date' END,
        CASE WHEN watch_duration_minutes < 0 THEN 'negative_minutes' END,
        CASE WHEN progress_percentage < 0 OR progress_percentage > 100 THEN 'bad_progress' END
    ) AS reasons
FROM @aligned_rows()
WHERE reasons <> ''
