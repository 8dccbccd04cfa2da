"""Structured Streaming jobs that process available input, stop, and resume from a checkpoint."""
