SELECT * FROM @engagement(sessions)
