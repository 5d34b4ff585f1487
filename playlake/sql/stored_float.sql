CASE WHEN isfinite($1) THEN TRY_CAST($1 AS FLOAT) END
