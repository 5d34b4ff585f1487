"""Shared Spark runtime utilities: session setup, scratch storage, size estimation, file access and concurrency."""
