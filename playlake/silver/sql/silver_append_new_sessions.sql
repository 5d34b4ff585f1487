SELECT * FROM @appended_sessions()
