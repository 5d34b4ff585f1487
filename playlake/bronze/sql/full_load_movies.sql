SELECT * FROM movies
