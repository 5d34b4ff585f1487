SELECT * FROM @mart_summary(stream_sessions)
