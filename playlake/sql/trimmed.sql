trim(nullif($1, ''), ' ')
