WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS viewers
    FROM (SELECT DISTINCT movie_id, user_id FROM @sessions() WHERE movie_id IS NOT NULL AND user_id IS NOT NULL)
),
pairs AS (
    SELECT
        a.movie_id,
        b.movie_id AS other_movie_id,
        count(*) AS shared_viewers,
        count(*) / (min(a.viewers) + min(b.viewers) - count(*)) AS jaccard
    FROM audience AS a JOIN audience AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2
    HAVING shared_viewers >= 2
)
SELECT
    movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_movie_id)::INTEGER AS position,
    * EXCLUDE (movie_id)
FROM pairs
QUALIFY position <= 5
