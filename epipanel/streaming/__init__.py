"""Structured Streaming jobs and restartable incremental loads."""
