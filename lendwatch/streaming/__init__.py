"""Structured Streaming jobs that update labels, scores and drift metrics between scheduled runs."""
