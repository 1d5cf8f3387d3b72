"""Structured Streaming jobs: feed files to bronze, and live silver and gold tables."""
