"""Structured Streaming jobs over edge rows that arrive over time."""
