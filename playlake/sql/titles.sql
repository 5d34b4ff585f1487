SELECT DISTINCT ON (movie_id) *
FROM (
    SELECT
        movie_id,
        @trimmed(title) AS title,
        @trimmed(content_type) AS content_type,
        @trimmed(genre_primary) AS genre_primary,
        @trimmed(genre_secondary) AS genre_secondary,
        @read_int(release_year) AS release_year,
        @read_int(duration_minutes) AS duration_minutes,
        @trimmed(rating) AS rating,
        @trimmed(language) AS language,
        @trimmed(country_of_origin) AS country_of_origin,
        @read_fractional(imdb_rating, FLOAT) AS imdb_rating,
        @read_fractional(production_budget, DOUBLE) AS production_budget,
        @read_fractional(box_office_revenue, DOUBLE) AS box_office_revenue,
        @read_int(number_of_seasons) AS number_of_seasons,
        @read_int(number_of_episodes) AS number_of_episodes,
        @read_boolean(is_platform_original) AS is_platform_original,
        @read_date(added_to_platform) AS added_to_platform,
        @read_boolean(content_warning) AS content_warning,
        nullif(synopsis, '') AS synopsis
    FROM movies
)
ORDER BY ALL DESC NULLS LAST
