CASE
    WHEN regexp_full_match(@unpadded($1), '[0-9]{4}(-[0-9]{1,2}){0,2}') THEN CAST(@read_date($1) AS TIMESTAMP)
    WHEN regexp_full_match(
        @unpadded($1),
        '[0-9-]+[ T]([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9](\.[0-9]*)?)?(Z|[+-][0-9]{2}:[0-5][0-9])?'
    )
    THEN @read_date($1)
        + to_hours(TRY_CAST(regexp_extract($1, '([0-9]+):', 1) AS INTEGER))
        + to_minutes(TRY_CAST(regexp_extract($1, ':([0-9]+)', 1) AS INTEGER))
        + to_seconds(coalesce(TRY_CAST(regexp_extract($1, ':[0-9]+:([0-9]+)', 1) AS INTEGER), 0))
        + to_microseconds(TRY_CAST(rpad(regexp_extract($1, '\.([0-9]*)', 1), 6, '0') AS INTEGER))
        - to_hours(coalesce(TRY_CAST(regexp_extract($1, '([+-][0-9]{2}):', 1) AS INTEGER), 0))
        - to_minutes(coalesce(TRY_CAST(regexp_replace(@unpadded($1), '.*([+-])[0-9]{2}:', '\1') AS INTEGER), 0))
END
