TRY_CAST(regexp_extract(@unpadded($1), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)
