SELECT DISTINCT ON (session_id) * FROM @batch_rows() ORDER BY ALL DESC NULLS LAST
