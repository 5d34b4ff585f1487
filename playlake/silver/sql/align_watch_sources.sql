SELECT * FROM @aligned_rows()
