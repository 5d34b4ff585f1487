SELECT * FROM watch_history WHERE session_id IS NOT NULL AND @read_date(watch_date) <= DATE '2025-03-01'
