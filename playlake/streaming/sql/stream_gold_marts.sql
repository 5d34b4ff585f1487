SELECT * FROM @mart_summary(first_reports)
