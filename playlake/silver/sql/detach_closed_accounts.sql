SELECT plays.* REPLACE (CASE WHEN closed.user_id IS NULL THEN plays.user_id END AS user_id)
FROM @sessions() AS plays
LEFT JOIN (SELECT user_id FROM users EXCEPT SELECT user_id FROM users_next) AS closed ON plays.user_id = closed.user_id
