SELECT
    session_id,
    user_id,
    movie_id,
    @read_date(watch_date) AS watch_date,
    @title_case(device_type) AS device_type,
    @read_int(watch_duration_minutes) AS watch_duration_minutes,
    @read_fractional(progress_percentage, FLOAT) AS progress_percentage,
    @title_case(action) AS action,
    @title_case(quality) AS quality,
    @title_case(location_country) AS location_country,
    @read_boolean(is_download) AS is_download,
    @read_int(user_rating) AS user_rating
FROM watch_history
