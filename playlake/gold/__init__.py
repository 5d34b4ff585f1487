"""The gold layer: data marts built from silver and published for SQL users."""
