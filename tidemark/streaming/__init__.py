"""Structured Streaming jobs: topic records into the raw lake and into the
bronze table."""
