WITH messages AS MATERIALIZED (
    SELECT DISTINCT
        message_id,
        CASE WHEN json_valid(payload) AND starts_with(@unpadded(payload), '{') THEN payload END AS body,
        body ->> 'started_at' AS started
    FROM watch_messages
)
SELECT
    message_id,
    CASE WHEN body IS NULL THEN 'rejected' ELSE 'landed' END AS status,
    @read_timestamp(started) AS started_at,
    @json_member(session_id, BIGINT, UBIGINT) AS session_id,
    @json_member(user_id, BIGINT, UBIGINT) AS user_id,
    @json_member(movie_id, BIGINT, UBIGINT) AS movie_id,
    @json_member(watch_date, VARCHAR) AS watch_date,
    @json_member(device_type, VARCHAR) AS device_type,
    @json_member(watch_duration_minutes, DOUBLE, BIGINT, UBIGINT) AS watch_duration_minutes,
    @json_member(progress_percentage, DOUBLE, BIGINT, UBIGINT) AS progress_percentage,
    @json_member(action, VARCHAR) AS action,
    @json_member(quality, VARCHAR) AS quality,
    @json_member(location_country, VARCHAR) AS location_country,
    @json_member(is_download, BOOLEAN) AS is_download,
    @json_member(user_rating, DOUBLE, BIGINT, UBIGINT) AS user_rating
FROM messages
