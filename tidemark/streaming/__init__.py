"""Structured Streaming jobs: rollups, dedupe and series state over streams."""
