SELECT DISTINCT ON (session_id) * FROM @reports() ORDER BY received_at, message_id
