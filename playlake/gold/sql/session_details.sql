SELECT
    session_id, user_id, movie_id, watch_date, watch_duration_minutes, location_country,
    title, content_type, genre_primary,
    subscription_plan, age, country AS home_country
FROM @sessions()
LEFT JOIN @titles() USING (movie_id)
LEFT JOIN @accounts(users) USING (user_id)
