WITH plays AS (@$1()),
titles AS (@titles()),
matched AS (SELECT * FROM plays JOIN titles USING (movie_id)),
every_play AS (SELECT sum(watch_duration_minutes)::BIGINT FROM plays),
known_titles AS (SELECT sum(watch_duration_minutes)::BIGINT FROM matched)
SELECT 'user_engagement' AS mart, count(*) AS row_count, (FROM every_play) AS total_watch_minutes
FROM (SELECT DISTINCT user_id FROM plays)
UNION ALL SELECT 'top_movies', count(DISTINCT movie_id), (FROM known_titles) FROM matched
UNION ALL SELECT 'genre_popularity', count(*), (FROM known_titles) FROM (SELECT DISTINCT genre_primary FROM matched)
UNION ALL SELECT 'daily_active_users', count(*), (FROM every_play) FROM (SELECT DISTINCT watch_date FROM plays)
UNION ALL SELECT 'peak_hours', count(*), (FROM every_play) FROM (SELECT DISTINCT watch_date FROM plays)
UNION ALL SELECT 'country_insights', count(*), (FROM every_play) FROM (SELECT DISTINCT location_country FROM plays)
UNION ALL SELECT 'ratings_vs_popularity', count(*), (FROM known_titles) FROM titles
UNION ALL SELECT 'completion_rate', count(*), NULL FROM (SELECT DISTINCT movie_id FROM plays)
