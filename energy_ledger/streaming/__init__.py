"""Structured Streaming versions of the collection and daily-power jobs."""
