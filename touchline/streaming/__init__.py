"""Structured Streaming jobs: live match scores, live standings and current player
valuations, each kept as a running aggregate in Spark's state store."""
