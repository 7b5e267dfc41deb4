"""Structured Streaming jobs over log files as they arrive in a watched folder."""
