nullif(lower(trim($1, ' ' || chr(9) || chr(10) || chr(13) || chr(160))), '')
