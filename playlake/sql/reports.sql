SELECT
    session_id,
    user_id,
    movie_id,
    @read_date(watch_date) AS watch_date,
    @title_case(device_type) AS device_type,
    @stored_int(watch_duration_minutes) AS watch_duration_minutes,
    @stored_float(progress_percentage) AS progress_percentage,
    @title_case(action) AS action,
    @title_case(quality) AS quality,
    @title_case(location_country) AS location_country,
    is_download,
    @stored_int(user_rating) AS user_rating,
    started_at,
    received_at,
    message_id
FROM watch_history_stream
