WITH RECURSIVE steps AS MATERIALIZED (
    SELECT lag(movie_id) OVER (PARTITION BY user_id ORDER BY watch_date, session_id) AS source, movie_id AS target
    FROM @sessions()
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND movie_id IS NOT NULL AND watch_date IS NOT NULL
),
nodes AS MATERIALIZED (
    SELECT target AS movie_id, count(*) FILTER (source <> target) AS incoming, count(*) OVER () AS n
    FROM steps
    GROUP BY target
),
edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS part
    FROM steps
    WHERE source <> target
    GROUP BY source, target
),
scores (iteration, movie_id, score) AS (
    SELECT 0, movie_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, movie_id, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(stranded, 0) / n)
    FROM scores
    JOIN nodes USING (movie_id)
    LEFT JOIN (
        SELECT target AS movie_id, sum(score * part) AS received FROM scores JOIN edges ON source = movie_id GROUP BY 1
    ) USING (movie_id)
    JOIN (
        SELECT iteration, sum(score) FILTER (movie_id NOT IN (SELECT source FROM edges)) AS stranded
        FROM scores
        GROUP BY 1
    ) USING (iteration)
    WHERE iteration < 20
)
SELECT movie_id, incoming, score FROM scores JOIN nodes USING (movie_id) WHERE iteration = 20
