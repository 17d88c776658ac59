"""Structured Streaming jobs that incrementally update a stored table and resume after restarts."""
