"""Ingestion jobs that copy the source database into the bronze layer without modifying any values."""
