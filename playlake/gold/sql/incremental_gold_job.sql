SELECT * FROM @mart_summary(appended_sessions)
