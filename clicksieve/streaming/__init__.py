"""Structured Streaming jobs that monitor a folder and update tables with exactly-once semantics."""
