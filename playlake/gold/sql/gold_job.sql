SELECT * FROM @mart_summary(sessions)
