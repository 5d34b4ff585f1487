CASE WHEN isfinite(TRY_CAST(@decimal_text($1) AS $2)) THEN TRY_CAST(@decimal_text($1) AS $2) END
