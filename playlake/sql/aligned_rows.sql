SELECT
    * REPLACE (
        @read_int(watch_duration_minutes) AS watch_duration_minutes,
        @read_fractional(progress_percentage, FLOAT) AS progress_percentage,
        @read_boolean(is_download) AS is_download,
        @read_int(user_rating) AS user_rating
    ),
    'batch' AS source
FROM watch_history
UNION ALL BY NAME
SELECT
    * EXCLUDE (message_id, received_at, started_at) REPLACE (
        @stored_int(watch_duration_minutes) AS watch_duration_minutes,
        @stored_float(progress_percentage) AS progress_percentage,
        @stored_int(user_rating) AS user_rating
    ),
    'stream' AS source
FROM watch_history_stream
