"""Structured Streaming jobs that keep Silver and its hourly counts current."""
