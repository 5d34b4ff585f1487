SELECT * EXCLUDE (started_at, received_at, message_id) FROM @reports()
