"""Sentiment scoring of social posts in tables and streams, built on Spark.

Posts arrive as JSON messages on a topic (or as rows of a table). The library
parses them against a fixed schema, scores each text with a rule-based lexicon
scorer, labels it positive, negative or neutral, and writes keyed JSON
messages, tables or readable report lines. Batch and streaming jobs share the
same DataFrame operators.
"""

__version__ = "0.1.0"
