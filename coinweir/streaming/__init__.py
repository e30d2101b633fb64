"""Structured Streaming jobs whose results are independent of arrival order and restarts.

Backfills deliver rows months late, so none of these jobs uses a watermark to drop late data.
"""
