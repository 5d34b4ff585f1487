"""Structured Streaming jobs that process play reports.

Each job takes a streaming DataFrame and a lake, and returns a writer with its checkpoint location set. Run it with
`runner.run_available_now` or `runner.run_at_interval`; on restart it resumes without data loss or duplicates.
"""
