SELECT movie_id, avg(progress_percentage) AS avg_completion_rate FROM @sessions() GROUP BY ALL
