SELECT * FROM @mart_summary(batch_sessions)
