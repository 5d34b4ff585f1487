WITH numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY @read_date(watch_date), session_id, user_id, movie_id, watch_date, device_type,
            watch_duration_minutes, progress_percentage, action, quality, location_country, is_download, user_rating
    ) AS place
    FROM watch_history
)
SELECT * EXCLUDE (place), ((place - 1) // 10000 + 1)::INTEGER AS run FROM numbered WHERE place <= 30000
