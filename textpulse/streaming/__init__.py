"""Structured Streaming jobs: the scoring pipeline, reports and stream aggregations."""
