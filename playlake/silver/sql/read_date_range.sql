SELECT * FROM @sessions() WHERE watch_date BETWEEN '2025-02-10' AND '2025-02-16'
