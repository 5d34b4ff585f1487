SELECT * FROM watch_history
