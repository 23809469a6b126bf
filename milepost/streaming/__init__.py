"""Structured Streaming jobs that resume from a checkpoint, process available data and stop."""
