SELECT DISTINCT ON (session_id) * EXCLUDE (received_at, message_id) FROM @reports() ORDER BY ALL DESC NULLS LAST
