"""Structured Streaming jobs that incrementally update tables as source rows arrive.

Each job can be stopped at any point and restarted without losing or double-counting rows.
"""
