SELECT column_name, cell FROM (SELECT COLUMNS(*)::VARCHAR FROM $1) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
