SELECT
    'bronze_users' AS folder,
    count(*) AS row_count,
    count(DISTINCT user_id) AS distinct_keys,
    count(*) - count(user_id) AS null_keys
FROM users
UNION ALL
SELECT unnest(['raw_movies', 'bronze_movies']), count(*), count(DISTINCT movie_id), count(*) - count(movie_id)
FROM movies
