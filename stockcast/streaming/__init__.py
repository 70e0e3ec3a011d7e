"""Structured Streaming jobs that incrementally update stored tables.

Rows may arrive months late and must still update their day's results, so no stream uses a
watermark. Results are independent of batch boundaries, arrival order and restarts.
"""
