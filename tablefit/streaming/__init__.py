"""Structured Streaming jobs: scoring requests, keeping summaries current."""
