"""Structured Streaming jobs: the rating table, the topic table and the event relay."""
