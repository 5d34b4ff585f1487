TRY_CAST(CASE
    WHEN starts_with(@unpadded($1), '0000') THEN NULL
    WHEN regexp_full_match(@unpadded($1), '[0-9]{4}') THEN @unpadded($1) || '-1-1'
    WHEN regexp_full_match(@unpadded($1), '[0-9]{4}-[0-9]{1,2}') THEN @unpadded($1) || '-1'
    ELSE regexp_extract(@unpadded($1), '(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$', 1)
END AS DATE)
