"""Orchestration of jobs into pipeline runs."""
