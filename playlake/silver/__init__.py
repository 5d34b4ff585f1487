"""The silver layer: typed, cleaned tables, deduplicated by key."""
