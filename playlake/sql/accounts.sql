SELECT DISTINCT ON (user_id) * FROM @account_rows($1) ORDER BY ALL DESC NULLS LAST
