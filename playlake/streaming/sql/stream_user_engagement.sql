SELECT * FROM @engagement(stream_sessions)
